-- Raw dish texts cleaned and mapped to catalogue dishes through aliases.
WITH p AS (
  SELECT order_id, list_filter(string_split(items_array_str, ','),
                               lambda x: replace(replace(x, ' ', ''), '"', '') <> '') AS pieces
  FROM order_log),
e AS (SELECT order_id, CAST(generate_subscripts(pieces, 1) AS INTEGER) AS item_sequence,
             unnest(pieces) AS raw_dish_name FROM p),
t AS (SELECT *, lower(trim(replace(raw_dish_name, '"', ''), ' ')) AS t FROM e),
cat AS (SELECT lower(item_name) AS t, min(item_name) AS nm FROM dim_food_item GROUP BY 1),
r AS (
  SELECT t.order_id, t.item_sequence, t.raw_dish_name,
         coalesce(a.item_name, cat.nm,
                  array_to_string(list_transform(string_split(t.t, ' '),
                                                 lambda w: upper(w[1:1]) || w[2:]), ' ')) AS clean_dish_name,
         (a.item_name IS NOT NULL OR cat.nm IS NOT NULL) AS matched
  FROM t LEFT JOIN dish_aliases a ON a.alias = t.t LEFT JOIN cat ON cat.t = t.t)
SELECT r.order_id, r.item_sequence, r.raw_dish_name, r.clean_dish_name, d.category, d.veg_flag, r.matched
FROM r LEFT JOIN dim_food_item d ON d.item_name = r.clean_dish_name
