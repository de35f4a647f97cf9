-- Recency, frequency and monetary value per ordering customer.
SELECT customer_id,
       CAST(date_diff('day', max(order_date), (SELECT max(order_date) FROM fact_orders) + 1) AS INTEGER) AS recency,
       CAST(count(*) AS BIGINT) AS frequency, CAST(sum(final_amount) AS DECIMAL(28,2)) AS monetary
FROM fact_orders WHERE customer_id IS NOT NULL GROUP BY 1
