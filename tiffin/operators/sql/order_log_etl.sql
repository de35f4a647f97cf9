-- Whole text-log flow: distinct valid rows split, cleaned and tagged into dish lines.
WITH src AS (SELECT *, row_number() OVER () AS rid FROM (SELECT DISTINCT * FROM order_log)),
c AS (
  SELECT *,
         coalesce(try_strptime(trim(order_timestamp, ' '), '%Y-%m-%d %H:%M:%S'),
                  try_strptime(trim(order_timestamp, ' '), '%Y-%m-%dT%H:%M:%S'),
                  try_strptime(trim(order_timestamp, ' '), '%Y-%m-%d %H:%M'),
                  try_strptime(trim(order_timestamp, ' '), '%d/%m/%Y %H:%M'),
                  try_strptime(trim(order_timestamp, ' '), '%Y-%m-%d')) AS ts,
         trim(regexp_replace(trim(order_amount, ' '), '^Rs\.', ''), ' ') AS amt,
         list_filter(string_split(items_array_str, ','),
                     lambda x: replace(replace(x, ' ', ''), '"', '') <> '') AS pieces
  FROM src),
v AS (
  SELECT rid, order_id, ts, CAST(replace(amt, ',', '') AS DECIMAL(18,2)) AS amount, pieces FROM c
  WHERE order_id IS NOT NULL AND trim(order_id, ' ') <> '' AND ts IS NOT NULL
    AND coalesce(len(pieces), 0) > 0
    AND regexp_full_match(amt, '([0-9]{1,3}(,[0-9]{3})+|[0-9]+)(\.[0-9]{1,2})?')),
e AS (SELECT rid, order_id, ts, amount, CAST(generate_subscripts(pieces, 1) AS INTEGER) AS item_sequence,
             unnest(pieces) AS raw_dish_name FROM v),
t AS (SELECT *, lower(trim(replace(raw_dish_name, '"', ''), ' ')) AS t FROM e),
cat AS (SELECT lower(item_name) AS t, min(item_name) AS nm FROM dim_food_item GROUP BY 1),
n AS (
  SELECT t.*, coalesce(a.item_name, cat.nm,
                  array_to_string(list_transform(string_split(t.t, ' '),
                                                 lambda w: upper(w[1:1]) || w[2:]), ' ')) AS clean_dish_name
  FROM t LEFT JOIN dish_aliases a ON a.alias = t.t LEFT JOIN cat ON cat.t = t.t),
l AS (
  SELECT n.*, d.category, d.veg_flag,
         coalesce((SELECT s.veg_season_tag FROM seasons s WHERE CAST(n.ts AS DATE) BETWEEN s.start_date AND s.end_date
                   ORDER BY s.priority LIMIT 1), 'Regular') AS tag
  FROM n LEFT JOIN dim_food_item d ON d.item_name = n.clean_dish_name),
f AS (SELECT rid, bool_and(coalesce(veg_flag = 'Veg', false)) AS allveg FROM l GROUP BY 1)
SELECT l.order_id, l.item_sequence, l.clean_dish_name, l.category, l.veg_flag, l.ts AS order_ts, CAST(l.ts AS DATE) AS order_date,
       CASE WHEN hour(l.ts) BETWEEN 5 AND 10 THEN 'Morning' WHEN hour(l.ts) BETWEEN 11 AND 15 THEN 'Afternoon'
            WHEN hour(l.ts) BETWEEN 16 AND 20 THEN 'Evening' ELSE 'Night' END AS meal_slot,
       l.tag AS veg_season_tag, coalesce(l.veg_flag = 'Veg', false) AND l.tag <> 'Regular' AS is_fasting_eligible,
       CAST(f.allveg AS INTEGER) AS is_veg_order, l.amount AS order_amount
FROM l JOIN f USING (rid)
