-- Headline platform figures over the stored star.
SELECT CAST(count(*) AS BIGINT) AS total_orders,
       (SELECT CAST(count(*) AS BIGINT) FROM dim_customer) AS total_customers,
       (SELECT CAST(count(*) AS BIGINT) FROM dim_restaurant) AS total_restaurants,
       CAST(sum(final_amount) AS DECIMAL(28,2)) AS total_revenue,
       round_even(CAST(sum(final_amount) AS DOUBLE) / count(*), 2) AS avg_order_value,
       round_even(CAST(count(*) FILTER (WHERE is_veg_order = 1) AS DOUBLE) / count(*) * 100, 1) AS overall_veg_pct,
       round_even(avg(delivery_time_min), 1) AS avg_delivery_time,
       round_even(avg(rating_given), 2) AS avg_rating
FROM fact_orders
