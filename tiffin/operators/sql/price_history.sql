-- Periods of equal price per restaurant and dish; a day's last line tells its price.
WITH d AS (
  SELECT o.restaurant_id, l.item_id, o.order_date, l.unit_price AS price
  FROM fact_order_items l JOIN fact_orders o USING (order_id)
  QUALIFY row_number() OVER (PARTITION BY o.restaurant_id, l.item_id, o.order_date
                             ORDER BY l.order_id DESC, l.order_item_id DESC) = 1),
c AS (
  SELECT * FROM d
  WINDOW w AS (PARTITION BY restaurant_id, item_id ORDER BY order_date)
  QUALIFY row_number() OVER w = 1 OR price IS DISTINCT FROM lag(price) OVER w)
SELECT restaurant_id, item_id, order_date AS valid_from,
       CAST(lead(order_date) OVER (PARTITION BY restaurant_id, item_id ORDER BY order_date)
            - INTERVAL 1 DAY AS DATE) AS valid_to, price
FROM c
