-- One flat row per order with customer and restaurant attributes.
SELECT o.order_id, c.customer_name, c.city AS customer_city, r.restaurant_name,
       r.city AS restaurant_city, r.primary_cuisine, o.order_date, o.order_time_slot,
       o.veg_season_tag, o.is_veg_order, o.item_count, o.gross_amount, o.discount_pct,
       o.discount_amount, o.delivery_fee, o.final_amount, o.delivery_time_min, o.rating_given,
       'CLEANED_DEDUPLICATED' AS etl_status
FROM fact_orders o LEFT JOIN dim_customer c USING (customer_id)
LEFT JOIN dim_restaurant r ON r.restaurant_id = o.restaurant_id
