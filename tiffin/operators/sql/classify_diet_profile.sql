-- Diet profile per source customer from the veg share of their partner lines.
WITH p AS (SELECT * FROM order_lines WHERE restaurant IN (SELECT restaurant FROM partners)),
c AS (SELECT customer_id, count(*) FILTER (WHERE lower(veg_or_non_veg) = 'veg') AS v, count(*) AS t
      FROM p WHERE customer_id IS NOT NULL GROUP BY 1)
SELECT customer_id, CAST(v AS BIGINT) AS veg_lines, CAST(t - v AS BIGINT) AS other_lines,
       CASE WHEN t - v = 0 AND v > 0 THEN 'Pure Veg' WHEN t - v > 2 * v THEN 'Non-Veg Enthusiast' ELSE 'Flexitarian' END AS diet_profile
FROM c
