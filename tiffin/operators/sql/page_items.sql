-- Catalogue page: skip 100 dishes in item_id order, return the next 50.
SELECT * FROM dim_food_item ORDER BY item_id LIMIT 50 OFFSET 100
