-- Order fact: one row per partner order with keys, slot, season, veg flag, count and prices.
WITH p AS (SELECT * FROM order_lines WHERE restaurant IN (SELECT restaurant FROM partners)),
cust AS (SELECT customer_id AS source_id, row_number() OVER (ORDER BY customer_id) AS cid
         FROM (SELECT DISTINCT customer_id FROM p WHERE customer_id IS NOT NULL)),
firsts AS (
  SELECT order_id, customer_id AS cust, restaurant AS rest, order_date, order_time, delivery_time_min, rating_given
  FROM p QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY src_order) = 1),
agg AS (
  SELECT f.*, x.all_veg, x.n, x.gross FROM firsts f JOIN (
    SELECT order_id, bool_and(coalesce(lower(veg_or_non_veg) = 'veg', false)) AS all_veg, count(*) AS n,
           sum((quantity * coalesce(price, 150.00))::DECIMAL(18,2)) AS gross
    FROM p GROUP BY order_id) x USING (order_id)),
tagged AS (
  SELECT a.*, coalesce((SELECT s.veg_season_tag FROM seasons s WHERE a.order_date BETWEEN s.start_date AND s.end_date
                        ORDER BY s.priority LIMIT 1), 'Regular') AS tag,
         CASE WHEN regexp_full_match(replace(split_part(a.order_time, ':', 1), ' ', ''), '[+-]?[0-9]+')
              THEN coalesce(TRY_CAST(replace(split_part(a.order_time, ':', 1), ' ', '') AS INTEGER), 99) END AS hr
  FROM agg a),
pr AS (
  SELECT t.*, CAST(gross AS DECIMAL(18,2)) AS g,
         CAST(CASE WHEN tag <> 'Regular' THEN 15 WHEN gross > 400 THEN 10 ELSE 0 END AS DECIMAL(5,2)) AS pct
  FROM tagged t)
SELECT pr.order_id, CAST(c.cid AS BIGINT) AS customer_id, CAST(pa.position AS BIGINT) AS restaurant_id, pr.order_date,
       CASE WHEN hr IS NULL THEN 'Evening' WHEN hr >= 5 AND hr < 11 THEN 'Morning' WHEN hr >= 11 AND hr < 16 THEN 'Afternoon'
            WHEN hr >= 16 AND hr < 21 THEN 'Evening' ELSE 'Night' END AS order_time_slot,
       tag AS veg_season_tag, CAST(all_veg AS INTEGER) AS is_veg_order, CAST(n AS INTEGER) AS item_count,
       g AS gross_amount, pct AS discount_pct,
       CAST(round(g * pct / 100, 2) AS DECIMAL(18,2)) AS discount_amount,
       CAST(CASE WHEN g > 300 THEN 0 ELSE 30 END AS DECIMAL(18,2)) AS delivery_fee,
       CAST(g - CAST(round(g * pct / 100, 2) AS DECIMAL(18,2)) + CASE WHEN g > 300 THEN 0 ELSE 30 END AS DECIMAL(18,2)) AS final_amount,
       delivery_time_min, rating_given
FROM pr LEFT JOIN cust c ON c.source_id = pr.cust LEFT JOIN partners pa ON pa.restaurant = pr.rest
