-- Dish catalogue: one row per distinct item text, attributes and id order from its first line.
WITH p AS (SELECT * FROM order_lines WHERE restaurant IN (SELECT restaurant FROM partners)),
f AS (SELECT * FROM p QUALIFY row_number() OVER (PARTITION BY item ORDER BY src_order) = 1)
SELECT CAST(row_number() OVER (ORDER BY src_order) AS BIGINT) AS item_id, item AS item_name,
       coalesce(cuisine, 'General') AS category,
       CASE WHEN lower(veg_or_non_veg) = 'veg' THEN 'Veg' ELSE 'Non-Veg' END AS veg_flag,
       coalesce(price, 150.00)::DECIMAL(18,2) AS price,
       CAST(NULL AS VARCHAR) AS combo_group, CAST(NULL AS VARCHAR) AS substitute_group
FROM f
