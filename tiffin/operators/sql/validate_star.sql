-- Violating rows per key constraint of the star.
WITH pk AS (
  SELECT 'dim_customer.pk' AS constraint_name, 'dim_customer' AS table_name,
         (SELECT coalesce(sum(n), 0) FROM (SELECT customer_id k, count(*) n FROM dim_customer GROUP BY 1) WHERE k IS NULL OR n > 1) AS violations
  UNION ALL SELECT 'dim_restaurant.pk', 'dim_restaurant',
         (SELECT coalesce(sum(n), 0) FROM (SELECT restaurant_id k, count(*) n FROM dim_restaurant GROUP BY 1) WHERE k IS NULL OR n > 1)
  UNION ALL SELECT 'dim_food_item.pk', 'dim_food_item',
         (SELECT coalesce(sum(n), 0) FROM (SELECT item_id k, count(*) n FROM dim_food_item GROUP BY 1) WHERE k IS NULL OR n > 1)
  UNION ALL SELECT 'fact_orders.pk', 'fact_orders',
         (SELECT coalesce(sum(n), 0) FROM (SELECT order_id k, count(*) n FROM fact_orders GROUP BY 1) WHERE k IS NULL OR n > 1)
  UNION ALL SELECT 'fact_order_items.pk', 'fact_order_items',
         (SELECT coalesce(sum(n), 0) FROM (SELECT order_item_id k, count(*) n FROM fact_order_items GROUP BY 1) WHERE k IS NULL OR n > 1)
  UNION ALL SELECT 'fact_orders.customer_id.fk', 'fact_orders',
         (SELECT count(*) FROM fact_orders WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM dim_customer WHERE customer_id IS NOT NULL))
  UNION ALL SELECT 'fact_orders.customer_id.null', 'fact_orders', (SELECT count(*) FROM fact_orders WHERE customer_id IS NULL)
  UNION ALL SELECT 'fact_orders.restaurant_id.fk', 'fact_orders',
         (SELECT count(*) FROM fact_orders WHERE restaurant_id IS NOT NULL AND restaurant_id NOT IN (SELECT restaurant_id FROM dim_restaurant WHERE restaurant_id IS NOT NULL))
  UNION ALL SELECT 'fact_orders.restaurant_id.null', 'fact_orders', (SELECT count(*) FROM fact_orders WHERE restaurant_id IS NULL)
  UNION ALL SELECT 'fact_order_items.order_id.fk', 'fact_order_items',
         (SELECT count(*) FROM fact_order_items WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM fact_orders WHERE order_id IS NOT NULL))
  UNION ALL SELECT 'fact_order_items.order_id.null', 'fact_order_items', (SELECT count(*) FROM fact_order_items WHERE order_id IS NULL)
  UNION ALL SELECT 'fact_order_items.item_id.fk', 'fact_order_items',
         (SELECT count(*) FROM fact_order_items WHERE item_id IS NOT NULL AND item_id NOT IN (SELECT item_id FROM dim_food_item WHERE item_id IS NOT NULL))
  UNION ALL SELECT 'fact_order_items.item_id.null', 'fact_order_items', (SELECT count(*) FROM fact_order_items WHERE item_id IS NULL))
SELECT constraint_name, table_name, CAST(violations AS BIGINT) AS violations FROM pk
