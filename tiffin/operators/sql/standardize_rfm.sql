-- Population z-scores of recency, frequency and monetary value.
WITH r AS (
  SELECT customer_id,
         CAST(date_diff('day', max(order_date), (SELECT max(order_date) FROM fact_orders) + 1) AS DOUBLE) AS rec,
         CAST(count(*) AS DOUBLE) AS fre, CAST(sum(final_amount) AS DOUBLE) AS mon
  FROM fact_orders WHERE customer_id IS NOT NULL GROUP BY 1),
s AS (SELECT avg(rec) mr, stddev_pop(rec) sr, avg(fre) mf, stddev_pop(fre) sf, avg(mon) mm, stddev_pop(mon) sm FROM r)
SELECT customer_id,
       CASE WHEN sr = 0 THEN 0.0 ELSE (rec - mr) / sr END AS recency_z,
       CASE WHEN sf = 0 THEN 0.0 ELSE (fre - mf) / sf END AS frequency_z,
       CASE WHEN sm = 0 THEN 0.0 ELSE (mon - mm) / sm END AS monetary_z
FROM r CROSS JOIN s
