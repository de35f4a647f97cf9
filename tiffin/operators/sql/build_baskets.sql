-- One basket per order over the 300 dish names with the most lines.
WITH j AS (SELECT l.order_id, l.quantity, d.item_name
           FROM (SELECT DISTINCT * FROM fact_order_items) l JOIN dim_food_item d USING (item_id)),
kept AS (SELECT item_name FROM j GROUP BY 1 ORDER BY count(*) DESC, item_name LIMIT 300),
pos AS (SELECT order_id, item_name FROM j WHERE item_name IN (SELECT item_name FROM kept)
        GROUP BY 1, 2 HAVING sum(quantity) > 0)
SELECT order_id, list_sort(list(item_name)) AS items FROM pos GROUP BY 1
