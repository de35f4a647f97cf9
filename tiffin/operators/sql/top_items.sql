-- The ten best-selling dishes by units.
WITH u AS (
  SELECT d.item_name, CAST(sum(l.quantity) AS BIGINT) AS quantity
  FROM (SELECT DISTINCT * FROM fact_order_items) l
  JOIN fact_orders o USING (order_id) JOIN dim_food_item d ON d.item_id = l.item_id
  GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY quantity DESC, item_name) AS INTEGER) AS rank, item_name, quantity
FROM u QUALIFY rank <= 10
