-- Orders per restaurant in each of the four slots, zero-filled.
SELECT r.restaurant_id, s.time_slot,
       CAST(count(o.order_id) AS BIGINT) AS orders
FROM dim_restaurant r CROSS JOIN (VALUES ('Morning'), ('Afternoon'), ('Evening'), ('Night')) s(time_slot)
LEFT JOIN fact_orders o ON o.restaurant_id = r.restaurant_id AND o.order_time_slot = s.time_slot
GROUP BY 1, 2
