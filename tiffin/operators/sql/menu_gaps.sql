WITH lines AS (
    SELECT o.restaurant_id, l.item_id, d.item_name, d.veg_flag, l.quantity
    FROM (SELECT DISTINCT * FROM fact_order_items) l
    JOIN fact_orders o USING (order_id) JOIN dim_food_item d USING (item_id)),
diets AS (
    SELECT restaurant_id, bool_and(veg_flag IS NOT DISTINCT FROM 'Veg') AS only_veg
    FROM lines GROUP BY restaurant_id),
offered AS (
    SELECT r.restaurant_id, l.item_id, l.item_name, l.veg_flag,
           CAST(sum(l.quantity) AS BIGINT) AS units, count(DISTINCT p.restaurant_id) AS peers
    FROM dim_restaurant r
    JOIN dim_restaurant p ON p.primary_cuisine = r.primary_cuisine
                         AND p.restaurant_id <> r.restaurant_id
    JOIN lines l ON l.restaurant_id = p.restaurant_id
    GROUP BY ALL),
ranked AS (
    SELECT o.*, row_number() OVER (PARTITION BY o.restaurant_id
                                   ORDER BY o.units DESC, o.item_id) AS rank
    FROM offered o LEFT JOIN diets d USING (restaurant_id)
    WHERE (NOT coalesce(d.only_veg, false) OR o.veg_flag = 'Veg')
      AND NOT EXISTS (SELECT 1 FROM lines x WHERE x.restaurant_id = o.restaurant_id
                                              AND x.item_id = o.item_id))
SELECT restaurant_id, CAST(rank AS INTEGER) AS rank, item_id, item_name, units, peers
FROM ranked WHERE rank <= 5
