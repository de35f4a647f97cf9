-- One copy of each distinct order-log record.
SELECT DISTINCT order_id, customer_name, order_timestamp, items_array_str, order_amount FROM order_log
