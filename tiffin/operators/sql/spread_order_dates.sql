-- Orders re-dated evenly over 2025 in order-id sequence, with their season tag.
WITH n AS (SELECT count(*) AS n FROM fact_orders),
i AS (SELECT order_id, row_number() OVER (ORDER BY order_id) - 1 AS i FROM fact_orders),
d AS (SELECT order_id, CAST(DATE '2025-01-01' + CAST(CASE WHEN n > 1 THEN (i * 364) // (n - 1) ELSE 0 END AS INTEGER) AS DATE) AS order_date
      FROM i CROSS JOIN n)
SELECT order_id, order_date,
       coalesce((SELECT s.veg_season_tag FROM seasons s WHERE d.order_date BETWEEN s.start_date AND s.end_date
                 ORDER BY s.priority LIMIT 1), 'Regular') AS veg_season_tag
FROM d
