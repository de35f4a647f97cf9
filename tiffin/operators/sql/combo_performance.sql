-- Orders, units and revenue of every combo group and substitute group of the catalogue.
WITH g AS (
  SELECT item_id, 'combo' AS group_type, combo_group AS group_name FROM dim_food_item
  WHERE trim(combo_group) <> ''
  UNION SELECT item_id, 'substitute', substitute_group FROM dim_food_item
  WHERE trim(substitute_group) <> ''),
l AS (
  SELECT DISTINCT order_item_id, order_id, item_id, quantity, unit_price, line_total
  FROM fact_order_items WHERE order_id IN (SELECT order_id FROM fact_orders))
SELECT group_type, group_name, count(DISTINCT order_id) AS orders,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units,
       CAST(coalesce(sum(line_total), 0) AS DECIMAL(28,2)) AS revenue
FROM g LEFT JOIN l USING (item_id) GROUP BY ALL
