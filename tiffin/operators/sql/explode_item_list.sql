-- One numbered row per non-empty comma-separated dish piece of each log row.
WITH p AS (
  SELECT order_id, list_filter(string_split(items_array_str, ','),
                               lambda x: replace(replace(x, ' ', ''), '"', '') <> '') AS pieces
  FROM order_log)
SELECT order_id, CAST(generate_subscripts(pieces, 1) AS INTEGER) AS item_sequence,
       unnest(pieces) AS raw_dish_name
FROM p
