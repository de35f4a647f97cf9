-- Revenue per customer city.
SELECT c.city, CAST(sum(o.final_amount) AS DECIMAL(28,2)) AS final_amount
FROM fact_orders o JOIN dim_customer c USING (customer_id) GROUP BY 1
