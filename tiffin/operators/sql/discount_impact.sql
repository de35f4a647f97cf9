-- Orders with and without a discount.
SELECT discount_pct > 0 AS has_discount, CAST(count(*) AS BIGINT) AS orders,
       round_even(CAST(sum(final_amount) AS DOUBLE) / count(*), 2) AS avg_order_value,
       round_even(CAST(sum(item_count) AS DOUBLE) / count(*), 2) AS avg_items
FROM fact_orders GROUP BY 1
