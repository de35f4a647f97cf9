-- Orders per stored time slot value.
SELECT order_time_slot AS time_slot, CAST(count(*) AS BIGINT) AS orders FROM fact_orders GROUP BY 1
