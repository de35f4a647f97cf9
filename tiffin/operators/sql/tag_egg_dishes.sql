-- Dishes whose name mentions an egg keyword re-flagged as Egg.
SELECT item_id, item_name, category,
       CASE WHEN lower(item_name) LIKE '%egg%' OR lower(item_name) LIKE '%omelette%'
                 OR lower(item_name) LIKE '%omlet%' OR lower(item_name) LIKE '%muttai%'
            THEN 'Egg' ELSE veg_flag END AS veg_flag,
       price, combo_group, substitute_group
FROM dim_food_item
