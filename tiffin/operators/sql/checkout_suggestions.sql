-- Up to three dishes per basket that the strongest pair rules lead to.
WITH j AS (SELECT l.order_id, l.quantity, d.item_name
           FROM (SELECT DISTINCT * FROM fact_order_items) l JOIN dim_food_item d USING (item_id)),
kept AS (SELECT item_name FROM j GROUP BY 1 ORDER BY count(*) DESC, item_name LIMIT 300),
e AS (SELECT order_id, item_name AS item FROM j WHERE item_name IN (SELECT item_name FROM kept)
      GROUP BY 1, 2 HAVING sum(quantity) > 0),
n AS (SELECT count(DISTINCT order_id) AS n FROM e),
c1 AS (SELECT item, count(*) AS c FROM e GROUP BY 1),
c2 AS (SELECT x.item AS a, y.item AS b, count(*) AS c FROM e x JOIN e y
       ON x.order_id = y.order_id AND x.item <> y.item GROUP BY 1, 2),
rules AS (
SELECT c2.a AS antecedent, c2.b AS consequent, CAST(c2.c AS BIGINT) AS basket_count,
       CAST(c2.c AS DOUBLE) / n.n AS support, CAST(c2.c AS DOUBLE) / ca.c AS confidence,
       CAST(c2.c AS DOUBLE) * n.n / (CAST(ca.c AS DOUBLE) * cb.c) AS lift
FROM c2 CROSS JOIN n JOIN c1 ca ON ca.item = c2.a JOIN c1 cb ON cb.item = c2.b
WHERE CAST(c2.c AS HUGEINT) * 10000 >= n.n
  AND CAST(c2.c AS HUGEINT) * 100 >= 5 * CAST(ca.c AS HUGEINT)
  AND CAST(c2.c AS HUGEINT) * n.n * 100 >= 105 * CAST(ca.c AS HUGEINT) * cb.c),
led AS (
  SELECT e.order_id, r.consequent AS dish, r.antecedent AS because_of, r.confidence, r.lift
  FROM e JOIN rules r ON r.antecedent = e.item
  WHERE NOT EXISTS (SELECT 1 FROM e x WHERE x.order_id = e.order_id AND x.item = r.consequent)
  QUALIFY row_number() OVER (PARTITION BY e.order_id, r.consequent
                             ORDER BY r.lift DESC, r.antecedent) = 1)
SELECT order_id, CAST(row_number() OVER (PARTITION BY order_id ORDER BY lift DESC, dish) AS INTEGER) AS rank,
       dish, because_of, confidence, lift
FROM led QUALIFY rank <= 3
