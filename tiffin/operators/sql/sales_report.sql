-- Orders and revenue per known restaurant with orders.
SELECT r.restaurant_id, r.restaurant_name, r.city, r.avg_rating,
       CAST(count(*) AS BIGINT) AS orders, CAST(sum(o.final_amount) AS DECIMAL(28,2)) AS revenue
FROM fact_orders o JOIN dim_restaurant r USING (restaurant_id)
GROUP BY 1, 2, 3, 4
