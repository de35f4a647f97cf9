-- Orders per restaurant per weekday inside the 2024-2025 calendar, zero-filled.
SELECT r.restaurant_id, w.weekday, CAST(count(o.order_id) AS BIGINT) AS orders
FROM dim_restaurant r
CROSS JOIN (VALUES ('Monday'), ('Tuesday'), ('Wednesday'), ('Thursday'), ('Friday'), ('Saturday'), ('Sunday')) w(weekday)
LEFT JOIN fact_orders o ON o.restaurant_id = r.restaurant_id AND dayname(o.order_date) = w.weekday
     AND o.order_date BETWEEN DATE '2024-01-01' AND DATE '2025-12-31'
GROUP BY 1, 2
