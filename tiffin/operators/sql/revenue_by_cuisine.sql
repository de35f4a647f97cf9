-- Revenue per restaurant primary cuisine.
SELECT r.primary_cuisine, CAST(sum(o.final_amount) AS DECIMAL(28,2)) AS final_amount
FROM fact_orders o JOIN dim_restaurant r USING (restaurant_id) GROUP BY 1
