-- After a reload the target order fact equals the source order fact.
SELECT * FROM fact_orders
