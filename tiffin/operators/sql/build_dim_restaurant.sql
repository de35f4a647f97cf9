-- Restaurant dimension: one row per partner with cleaned listing, city label and cycled offer.
WITH f AS (
  SELECT * FROM listings WHERE restaurant IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY restaurant ORDER BY src_order) = 1),
c AS (
  SELECT restaurant,
       CASE WHEN regexp_full_match(coalesce(rating, ''), '([0-9]+\.?[0-9]*|\.[0-9]+)') AND CAST(rating AS DOUBLE) > 0
            THEN CAST(rating AS DOUBLE) ELSE 4.2 END AS rating,
       CASE WHEN rc LIKE '%K%' THEN coalesce(CAST(trunc(TRY_CAST(trim(replace(rc, 'K', '')) AS DOUBLE) * 1000) AS INTEGER), 1000)
            WHEN regexp_full_match(coalesce(rc, ''), '-?[0-9]+') THEN coalesce(TRY_CAST(rc AS INTEGER), 500) ELSE 500 END AS rating_count,
       CASE WHEN regexp_full_match(coalesce(cost, ''), '[0-9]+') THEN coalesce(TRY_CAST(cost AS INTEGER), 350) ELSE 350 END AS cost,
       split_part(cuisine, ',', 1) AS cuisine, subcity
  FROM (SELECT *, trim(replace(replace(replace(rating_count, '+', ''), ',', ''), ' ratings', '')) AS rc FROM f)),
p AS (SELECT *, row_number() OVER (ORDER BY position) AS k FROM partners),
o AS (SELECT offer_text, row_number() OVER (ORDER BY slot) AS r FROM offers)
SELECT CAST(p.position AS BIGINT) AS restaurant_id, p.restaurant AS restaurant_name,
       'Kavipuram (' || coalesce(c.subcity, 'Kavipuram') || ')' AS city,
       coalesce(c.cuisine, 'Multi-Cuisine') AS primary_cuisine,
       CAST(round(CAST(coalesce(c.rating, 4.2) AS DECIMAL(18,6)), 1) AS DOUBLE) AS avg_rating,
       CAST(CASE WHEN c.rating_count > 0 THEN c.rating_count ELSE 1500 END AS INTEGER) AS total_ratings,
       CAST(CASE WHEN c.cost > 0 THEN c.cost ELSE 350 END AS INTEGER) AS cost_for_two,
       o.offer_text AS current_offer
FROM p LEFT JOIN c USING (restaurant)
LEFT JOIN o ON o.r = ((p.k - 1) % (SELECT count(*) FROM offers)) + 1
