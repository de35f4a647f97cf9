-- Dishes whose name or category contains 'biryani', any case.
SELECT * FROM dim_food_item
WHERE coalesce(contains(lower(item_name), 'biryani'), false) OR coalesce(contains(lower(category), 'biryani'), false)
