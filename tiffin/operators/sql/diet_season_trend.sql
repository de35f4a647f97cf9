-- Vegetarian share per diet profile and Regular / Veg Season bucket.
SELECT c.diet_profile,
       CASE WHEN coalesce(o.veg_season_tag, 'Regular') = 'Regular' THEN 'Regular' ELSE 'Veg Season' END AS season_bucket,
       CAST(count(*) AS BIGINT) AS total_orders,
       CAST(count(*) FILTER (WHERE o.is_veg_order = 1) AS BIGINT) AS veg_orders,
       round_even(CAST(count(*) FILTER (WHERE o.is_veg_order = 1) AS DOUBLE) / count(*) * 100, 1) AS veg_pct
FROM fact_orders o JOIN dim_customer c USING (customer_id) GROUP BY 1, 2
