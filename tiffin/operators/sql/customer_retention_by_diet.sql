-- Monthly cohort retention per diet profile of known customers.
WITH m AS (SELECT DISTINCT customer_id, date_trunc('month', order_date) AS month
           FROM fact_orders WHERE customer_id IS NOT NULL),
f AS (SELECT m.customer_id, min(m.month) AS cohort, any_value(c.diet_profile) AS diet_profile
      FROM m JOIN dim_customer c USING (customer_id) GROUP BY 1),
s AS (SELECT diet_profile, cohort, count(*) AS cohort_size FROM f GROUP BY 1, 2),
a AS (SELECT f.diet_profile, f.cohort, CAST(date_diff('month', f.cohort, m.month) AS INTEGER) AS months_since,
             count(*) AS customers
      FROM m JOIN f USING (customer_id) GROUP BY 1, 2, 3)
SELECT a.diet_profile, strftime(a.cohort, '%Y-%m') AS cohort_month, a.months_since,
       CAST(a.customers AS BIGINT) AS customers, CAST(s.cohort_size AS BIGINT) AS cohort_size,
       round_even(CAST(a.customers AS DOUBLE) / s.cohort_size * 100, 1) AS retention_pct
FROM a JOIN s ON a.cohort = s.cohort AND a.diet_profile IS NOT DISTINCT FROM s.diet_profile
