-- An empty target after the first load holds the source order fact.
SELECT * FROM fact_orders
