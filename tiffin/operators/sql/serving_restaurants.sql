-- Per dish, the four restaurants that served it in the most lines.
WITH c AS (
  SELECT l.item_id, o.restaurant_id, CAST(count(*) AS BIGINT) AS times_ordered
  FROM (SELECT DISTINCT * FROM fact_order_items) l JOIN fact_orders o USING (order_id)
  JOIN dim_restaurant r ON r.restaurant_id = o.restaurant_id
  GROUP BY 1, 2)
SELECT c.item_id,
       CAST(row_number() OVER (PARTITION BY c.item_id ORDER BY c.times_ordered DESC, r.avg_rating DESC NULLS FIRST, c.restaurant_id) AS INTEGER) AS rank,
       c.restaurant_id, r.restaurant_name, r.city, coalesce(r.avg_rating, 0.0) AS avg_rating, r.current_offer, c.times_ordered
FROM c JOIN dim_restaurant r USING (restaurant_id) QUALIFY rank <= 4
