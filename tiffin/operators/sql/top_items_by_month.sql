-- Five best-selling dishes per month name, years pooled.
WITH u AS (
  SELECT monthname(o.order_date) AS month_name, d.item_name, CAST(sum(l.quantity) AS BIGINT) AS quantity
  FROM (SELECT DISTINCT * FROM fact_order_items) l
  JOIN fact_orders o USING (order_id) JOIN dim_food_item d ON d.item_id = l.item_id
  GROUP BY 1, 2)
SELECT month_name, CAST(row_number() OVER (PARTITION BY month_name ORDER BY quantity DESC, item_name) AS INTEGER) AS rank,
       item_name, quantity
FROM u QUALIFY rank <= 5
