-- Each restaurant's eight best-selling dishes by units.
WITH u AS (
  SELECT o.restaurant_id, d.item_name, CAST(sum(l.quantity) AS BIGINT) AS units
  FROM (SELECT DISTINCT * FROM fact_order_items) l JOIN fact_orders o USING (order_id)
  JOIN dim_food_item d ON d.item_id = l.item_id GROUP BY 1, 2)
SELECT restaurant_id, CAST(row_number() OVER (PARTITION BY restaurant_id ORDER BY units DESC, item_name) AS INTEGER) AS rank,
       item_name, units
FROM u QUALIFY rank <= 8
