-- Customer dimension: dense ids in source-id order, pseudonymous names, diet profile.
WITH p AS (SELECT * FROM order_lines WHERE restaurant IN (SELECT restaurant FROM partners)),
c AS (SELECT customer_id, count(*) FILTER (WHERE lower(veg_or_non_veg) = 'veg') AS v, count(*) AS t
      FROM p WHERE customer_id IS NOT NULL GROUP BY 1),
n AS (SELECT *, row_number() OVER (ORDER BY customer_id) - 1 AS i FROM c)
SELECT CAST(i + 1 AS BIGINT) AS customer_id, customer_id AS source_id,
       'First' || CAST(i % 20 AS VARCHAR) || ' Last' || CAST((3 * i) % 15 AS VARCHAR) || ' ' || CAST(i + 101 AS VARCHAR) AS customer_name,
       CAST(NULL AS INTEGER) AS age, CAST(NULL AS VARCHAR) AS gender, 'Kavipuram' AS city,
       CASE WHEN t - v = 0 AND v > 0 THEN 'Pure Veg' WHEN t - v > 2 * v THEN 'Non-Veg Enthusiast' ELSE 'Flexitarian' END AS diet_profile,
       CAST(NULL AS DATE) AS signup_date
FROM n
