-- Order-log rows with a usable id, timestamp, dish list and amount, typed.
WITH c AS (
  SELECT *,
         coalesce(try_strptime(trim(order_timestamp, ' '), '%Y-%m-%d %H:%M:%S'),
                  try_strptime(trim(order_timestamp, ' '), '%Y-%m-%dT%H:%M:%S'),
                  try_strptime(trim(order_timestamp, ' '), '%Y-%m-%d %H:%M'),
                  try_strptime(trim(order_timestamp, ' '), '%d/%m/%Y %H:%M'),
                  try_strptime(trim(order_timestamp, ' '), '%Y-%m-%d')) AS ts,
         trim(regexp_replace(trim(order_amount, ' '), '^Rs\.', ''), ' ') AS amt
  FROM order_log)
SELECT order_id, trim(customer_name, ' ') AS customer_name, ts AS order_ts, items_array_str,
       CAST(replace(amt, ',', '') AS DECIMAL(18,2)) AS order_amount
FROM c
WHERE order_id IS NOT NULL AND trim(order_id, ' ') <> '' AND ts IS NOT NULL
  AND coalesce(len(list_filter(string_split(items_array_str, ','),
                               lambda x: replace(replace(x, ' ', ''), '"', '') <> '')), 0) > 0
  AND regexp_full_match(amt, '([0-9]{1,3}(,[0-9]{3})+|[0-9]+)(\.[0-9]{1,2})?')
