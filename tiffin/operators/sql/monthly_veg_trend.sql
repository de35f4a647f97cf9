-- Vegetarian share of orders per calendar month.
SELECT strftime(order_date, '%Y-%m') AS month_year,
       CAST(count(*) AS BIGINT) AS total_orders,
       CAST(count(*) FILTER (WHERE is_veg_order = 1) AS BIGINT) AS veg_orders,
       round_even(CAST(count(*) FILTER (WHERE is_veg_order = 1) AS DOUBLE) / count(*) * 100, 1) AS veg_pct
FROM fact_orders GROUP BY 1
