-- Recomputed discount, fee and final amount per order, flagging stored values that differ.
WITH p AS (
  SELECT order_id, gross_amount AS g, discount_pct AS s_pct, discount_amount AS s_disc,
         delivery_fee AS s_fee, final_amount AS s_final,
         CAST(CASE WHEN coalesce(veg_season_tag, 'Regular') <> 'Regular' THEN 15
                   WHEN gross_amount > 400 THEN 10 ELSE 0 END AS DECIMAL(5,2)) AS pct
  FROM fact_orders),
q AS (
  SELECT *, CAST(round(g * pct / 100, 2) AS DECIMAL(18,2)) AS disc,
         CAST(CASE WHEN g > 300 THEN 0 ELSE 30 END AS DECIMAL(18,2)) AS fee FROM p)
SELECT order_id, pct AS discount_pct, disc AS discount_amount, fee AS delivery_fee,
       CAST(g - disc + fee AS DECIMAL(18,2)) AS final_amount,
       (pct IS DISTINCT FROM s_pct) OR (disc IS DISTINCT FROM s_disc) OR (fee IS DISTINCT FROM s_fee)
         OR (CAST(g - disc + fee AS DECIMAL(18,2)) IS DISTINCT FROM s_final) AS changed
FROM q
