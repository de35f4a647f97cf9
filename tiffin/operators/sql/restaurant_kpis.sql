-- Per-restaurant performance figures with defaults for restaurants without orders.
WITH o AS (
  SELECT restaurant_id, count(*) AS n, avg(item_count) AS items, avg(rating_given) AS rating,
         avg(delivery_time_min) AS delivery, count(DISTINCT customer_id) AS customers,
         count(*) FILTER (WHERE is_veg_order = 1) AS veg
  FROM fact_orders GROUP BY 1),
rc AS (
  SELECT restaurant_id, count(*) AS returning FROM (
    SELECT restaurant_id, customer_id FROM fact_orders WHERE customer_id IS NOT NULL
    GROUP BY 1, 2 HAVING count(*) >= 2) GROUP BY 1),
u AS (
  SELECT o.restaurant_id, sum(CASE WHEN d.veg_flag = 'Veg' THEN l.quantity ELSE 0 END) AS veg_units,
         sum(l.quantity) AS units
  FROM (SELECT DISTINCT * FROM fact_order_items) l JOIN fact_orders o USING (order_id)
  JOIN dim_food_item d ON d.item_id = l.item_id GROUP BY 1)
SELECT r.restaurant_id, CAST(coalesce(o.n, 0) AS BIGINT) AS total_orders,
       coalesce(round_even(o.items, 2), 0.0) AS avg_items_per_order,
       coalesce(round_even(o.rating, 2), 0.0) AS avg_rating_given,
       coalesce(round_even(o.delivery, 1), 0.0) AS avg_delivery_time,
       CAST(coalesce(o.customers, 0) AS BIGINT) AS repeat_customers,
       CAST(coalesce(rc.returning, 0) AS BIGINT) AS returning_customers,
       CASE WHEN coalesce(u.units, 0) = 0 THEN 100.0
            ELSE round_even(CAST(u.veg_units AS DOUBLE) / u.units * 100, 1) END AS veg_order_pct,
       coalesce(round_even(CAST(o.veg AS DOUBLE) / o.n * 100, 1), 0.0) AS veg_orders_share
FROM dim_restaurant r LEFT JOIN o USING (restaurant_id) LEFT JOIN rc ON rc.restaurant_id = r.restaurant_id
LEFT JOIN u ON u.restaurant_id = r.restaurant_id
