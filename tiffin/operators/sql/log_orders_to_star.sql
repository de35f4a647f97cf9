-- The order fact with the logged orders whose dishes are all in the catalogue.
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
  SELECT n.*, d.item_id, d.price, d.veg_flag,
         coalesce((SELECT s.veg_season_tag FROM seasons s WHERE CAST(n.ts AS DATE) BETWEEN s.start_date AND s.end_date
                   ORDER BY s.priority LIMIT 1), 'Regular') AS tag
  FROM n LEFT JOIN dim_food_item d ON d.item_name = n.clean_dish_name),
m AS (SELECT rid, CAST(substr(order_id, 4) AS BIGINT) AS number FROM v
      WHERE regexp_full_match(order_id, 'ORD[0-9]{1,18}')),
once AS (SELECT number, any_value(rid) AS rid FROM m GROUP BY 1 HAVING count(*) = 1),
g AS (
  SELECT once.number, min(ts) AS ts, min(tag) AS tag, count(*) AS dishes,
         bool_and(coalesce(veg_flag = 'Veg', false)) AS allveg, CAST(sum(price) AS DECIMAL(18,2)) AS g
  FROM l JOIN once USING (rid) WHERE once.number NOT IN (SELECT order_id FROM fact_orders)
  GROUP BY 1 HAVING count(*) = count(item_id)),
p AS (
  SELECT *, CAST(CASE WHEN tag <> 'Regular' THEN 15 WHEN g > 400 THEN 10 ELSE 0 END AS DECIMAL(5,2)) AS pct,
         CAST(CASE WHEN g > 300 THEN 0 ELSE 30 END AS DECIMAL(18,2)) AS fee FROM g),
q AS (SELECT *, CAST(round(g * pct / 100, 2) AS DECIMAL(18,2)) AS disc FROM p)
SELECT order_id, customer_id, restaurant_id, order_date, order_time_slot, veg_season_tag, is_veg_order,
       item_count, gross_amount, discount_pct, discount_amount, delivery_fee, final_amount,
       delivery_time_min, rating_given
FROM fact_orders
UNION ALL
SELECT number, NULL, NULL, CAST(ts AS DATE),
       CASE WHEN hour(ts) BETWEEN 5 AND 10 THEN 'Morning' WHEN hour(ts) BETWEEN 11 AND 15 THEN 'Afternoon'
            WHEN hour(ts) BETWEEN 16 AND 20 THEN 'Evening' ELSE 'Night' END,
       tag, CAST(allveg AS INTEGER), CAST(dishes AS INTEGER), g, pct, disc, fee,
       CAST(g - disc + fee AS DECIMAL(18,2)), NULL, NULL
FROM q
