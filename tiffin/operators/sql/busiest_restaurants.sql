-- The ten known restaurants with the most orders.
WITH c AS (SELECT restaurant_id, CAST(count(*) AS BIGINT) AS orders FROM fact_orders GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY c.orders DESC, c.restaurant_id) AS INTEGER) AS rank,
       c.restaurant_id, r.restaurant_name, c.orders
FROM c JOIN dim_restaurant r USING (restaurant_id) QUALIFY rank <= 10
