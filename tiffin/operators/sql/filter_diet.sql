-- Dishes flagged exactly 'Veg'.
SELECT * FROM dim_food_item WHERE veg_flag = 'Veg'
