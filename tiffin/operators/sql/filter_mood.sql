-- Egg dishes in the Sweet Craving categories, or all Egg dishes when none is.
WITH d AS (SELECT * FROM dim_food_item WHERE veg_flag = 'Egg'),
m AS (SELECT * FROM d WHERE category IN ('Bakery', 'Desserts', 'Juices', 'Beverages', 'Sweets'))
SELECT * FROM m
UNION ALL
SELECT * FROM d WHERE NOT EXISTS (SELECT 1 FROM m)
