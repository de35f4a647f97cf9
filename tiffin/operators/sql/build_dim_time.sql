-- Daily calendar 2024-01-01 .. 2025-12-31 with names, weekend flag and season tag.
WITH d AS (SELECT CAST(range AS DATE) AS date FROM range(DATE '2024-01-01', DATE '2026-01-01', INTERVAL 1 DAY))
SELECT d.date, dayname(d.date) AS day_of_week, isodow(d.date) >= 6 AS is_weekend,
       CAST(month(d.date) AS INTEGER) AS month, monthname(d.date) AS month_name, CAST(year(d.date) AS INTEGER) AS year,
       coalesce((SELECT s.veg_season_tag FROM seasons s WHERE d.date BETWEEN s.start_date AND s.end_date
                 ORDER BY s.priority LIMIT 1), 'Regular') AS veg_season_tag
FROM d
