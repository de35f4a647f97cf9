-- Distinct valid log rows with their amount reconciled against the dishes' list prices.
WITH src AS (SELECT DISTINCT * FROM order_log),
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
  SELECT row_number() OVER () AS rid, order_id, ts, CAST(replace(amt, ',', '') AS DECIMAL(18,2)) AS amount, pieces
  FROM c
  WHERE order_id IS NOT NULL AND trim(order_id, ' ') <> '' AND ts IS NOT NULL
    AND coalesce(len(pieces), 0) > 0
    AND regexp_full_match(amt, '([0-9]{1,3}(,[0-9]{3})+|[0-9]+)(\.[0-9]{1,2})?')),
e AS (SELECT rid, unnest(pieces) AS raw FROM v),
t AS (SELECT rid, lower(trim(replace(raw, '"', ''), ' ')) AS t FROM e),
cat AS (SELECT lower(item_name) AS t, min(item_name) AS nm FROM dim_food_item GROUP BY 1),
n AS (
  SELECT t.rid, coalesce(a.item_name, cat.nm,
                  array_to_string(list_transform(string_split(t.t, ' '),
                                                 lambda w: upper(w[1:1]) || w[2:]), ' ')) AS clean
  FROM t LEFT JOIN dish_aliases a ON a.alias = t.t LEFT JOIN cat ON cat.t = t.t),
p AS (SELECT n.rid, count(*) AS dishes, count(d.price) AS priced, sum(d.price) AS total
      FROM n LEFT JOIN dim_food_item d ON d.item_name = n.clean GROUP BY 1)
SELECT v.order_id, v.ts AS order_ts, v.amount AS order_amount, CAST(p.dishes AS BIGINT) AS dishes,
       CAST(p.priced AS BIGINT) AS priced_dishes,
       CAST(coalesce(p.total, 0) AS DECIMAL(18,2)) AS catalog_total,
       CAST(v.amount - coalesce(p.total, 0) AS DECIMAL(18,2)) AS difference,
       CASE WHEN p.priced < p.dishes THEN 'unpriced_dish'
            WHEN v.amount - coalesce(p.total, 0) = 0 THEN 'equal'
            WHEN v.amount - coalesce(p.total, 0) > 0 THEN 'above' ELSE 'below' END AS status
FROM v JOIN p USING (rid)
