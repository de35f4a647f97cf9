-- Vegetarian share of each restaurant's orders per season tag.
SELECT restaurant_id, veg_season_tag, CAST(count(*) AS BIGINT) AS orders,
       round_even(avg(is_veg_order) * 100, 1) AS veg_pct
FROM fact_orders GROUP BY 1, 2
