-- Rows written per exported star table.
SELECT 'dim_customer' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM dim_customer
UNION ALL SELECT 'dim_restaurant', CAST(count(*) AS BIGINT) FROM dim_restaurant
UNION ALL SELECT 'dim_food_item', CAST(count(*) AS BIGINT) FROM dim_food_item
UNION ALL SELECT 'fact_orders', CAST(count(*) AS BIGINT) FROM fact_orders
UNION ALL SELECT 'fact_order_items', CAST(count(*) AS BIGINT) FROM fact_order_items
