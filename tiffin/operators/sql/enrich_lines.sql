-- Distinct stored lines joined to their order and dish, with month and weekday names.
SELECT l.order_item_id, l.order_id, l.item_id, l.quantity, l.line_total, d.item_name,
       d.category, d.veg_flag, o.restaurant_id, o.customer_id, o.order_date, o.veg_season_tag,
       monthname(o.order_date) AS month_name, dayname(o.order_date) AS weekday
FROM (SELECT DISTINCT * FROM fact_order_items) l
JOIN fact_orders o USING (order_id) JOIN dim_food_item d ON d.item_id = l.item_id
