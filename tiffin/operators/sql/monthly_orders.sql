-- Orders per restaurant and month.
SELECT restaurant_id, strftime(order_date, '%Y-%m') AS month_year, CAST(count(*) AS BIGINT) AS orders
FROM fact_orders GROUP BY 1, 2
