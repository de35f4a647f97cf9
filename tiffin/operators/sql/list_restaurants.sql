-- Restaurant directory.
SELECT restaurant_id, restaurant_name, city, primary_cuisine, coalesce(avg_rating, 0.0) AS avg_rating, current_offer
FROM dim_restaurant
