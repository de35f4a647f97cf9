-- Delivery time, rating and share of orders over 45 minutes per restaurant and slot.
SELECT restaurant_id, order_time_slot AS time_slot, CAST(count(*) AS BIGINT) AS orders,
       round_even(avg(delivery_time_min), 1) AS avg_delivery_time,
       round_even(avg(rating_given), 2) AS avg_rating,
       round_even(CAST(count(*) FILTER (WHERE delivery_time_min > 45) AS DOUBLE)
                  / nullif(count(delivery_time_min), 0) * 100, 1) AS late_share
FROM fact_orders WHERE order_time_slot IS NOT NULL GROUP BY 1, 2
