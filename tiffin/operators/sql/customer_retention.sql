-- Monthly cohort retention: share of each first-order month's customers active in later months.
WITH m AS (SELECT DISTINCT customer_id, date_trunc('month', order_date) AS month
           FROM fact_orders WHERE customer_id IS NOT NULL),
f AS (SELECT customer_id, min(month) AS cohort FROM m GROUP BY 1),
s AS (SELECT cohort, count(*) AS cohort_size FROM f GROUP BY 1),
a AS (SELECT f.cohort, CAST(date_diff('month', f.cohort, m.month) AS INTEGER) AS months_since,
             count(*) AS customers
      FROM m JOIN f USING (customer_id) GROUP BY 1, 2)
SELECT strftime(a.cohort, '%Y-%m') AS cohort_month, a.months_since, CAST(a.customers AS BIGINT) AS customers,
       CAST(s.cohort_size AS BIGINT) AS cohort_size,
       round_even(CAST(a.customers AS DOUBLE) / s.cohort_size * 100, 1) AS retention_pct
FROM a JOIN s USING (cohort)
