-- Display price per dish from category rules or the id-based fallback.
SELECT item_id, item_name,
       CAST(CASE category
         WHEN 'Biryani' THEN CASE WHEN veg_flag = 'Non-Veg' THEN 310 ELSE 190 END
         WHEN 'Curry' THEN CASE WHEN veg_flag = 'Non-Veg' THEN 260 ELSE 210 END
         WHEN 'Starter' THEN CASE WHEN veg_flag = 'Non-Veg' THEN 220 ELSE 160 END
         WHEN 'Bread' THEN 45 WHEN 'Chinese' THEN 180 WHEN 'South Indian' THEN 85 WHEN 'Dessert' THEN 75
         ELSE 90 + (item_id * 37) % 160 END AS DOUBLE) AS price,
       price AS catalog_price
FROM dim_food_item
