-- Units per restaurant, month and dish veg flag.
SELECT o.restaurant_id, strftime(o.order_date, '%Y-%m') AS month_year, d.veg_flag,
       CAST(sum(l.quantity) AS BIGINT) AS units
FROM (SELECT DISTINCT * FROM fact_order_items) l JOIN fact_orders o USING (order_id)
JOIN dim_food_item d ON d.item_id = l.item_id GROUP BY 1, 2, 3
