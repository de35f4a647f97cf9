-- Order-line fact: one row per partner line, numbered by (order_id, src_order).
WITH p AS (SELECT * FROM order_lines WHERE restaurant IN (SELECT restaurant FROM partners)),
f AS (SELECT * FROM p QUALIFY row_number() OVER (PARTITION BY item ORDER BY src_order) = 1),
d AS (SELECT item, row_number() OVER (ORDER BY src_order) AS item_id FROM f)
SELECT CAST(row_number() OVER (ORDER BY p.order_id, p.src_order) AS BIGINT) AS order_item_id,
       p.order_id, CAST(d.item_id AS BIGINT) AS item_id, p.quantity,
       coalesce(p.price, 150.00)::DECIMAL(18,2) AS unit_price,
       (p.quantity * coalesce(p.price, 150.00))::DECIMAL(18,2) AS line_total, p.src_order
FROM p JOIN d USING (item)
