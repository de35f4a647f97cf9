-- Date, year, month name, weekday, hour and meal slot of each readable timestamp.
WITH c AS (
  SELECT order_id,
         coalesce(try_strptime(trim(order_timestamp, ' '), '%Y-%m-%d %H:%M:%S'),
                  try_strptime(trim(order_timestamp, ' '), '%Y-%m-%dT%H:%M:%S'),
                  try_strptime(trim(order_timestamp, ' '), '%Y-%m-%d %H:%M'),
                  try_strptime(trim(order_timestamp, ' '), '%d/%m/%Y %H:%M'),
                  try_strptime(trim(order_timestamp, ' '), '%Y-%m-%d')) AS ts
  FROM order_log)
SELECT order_id, ts AS order_ts, CAST(ts AS DATE) AS order_date, CAST(year(ts) AS INTEGER) AS year,
       monthname(ts) AS month_name, dayname(ts) AS weekday, CAST(hour(ts) AS INTEGER) AS hour,
       CASE WHEN hour(ts) BETWEEN 5 AND 10 THEN 'Morning' WHEN hour(ts) BETWEEN 11 AND 15 THEN 'Afternoon'
            WHEN hour(ts) BETWEEN 16 AND 20 THEN 'Evening' ELSE 'Night' END AS meal_slot
FROM c WHERE ts IS NOT NULL
