-- Appending the star to an empty target gives its order lines with exact repeats removed.
SELECT DISTINCT * FROM fact_order_items
