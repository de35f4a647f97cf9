-- Catalogue dishes per veg flag.
SELECT veg_flag, CAST(count(*) AS BIGINT) AS dishes FROM dim_food_item GROUP BY 1
