-- Moods whose category list holds each dish's category, in mood order.
WITH moods(pos, mood, category) AS (VALUES
  (1, 'Comfort Food', 'South Indian'), (1, 'Comfort Food', 'North Indian'), (1, 'Comfort Food', 'Indian'),
  (1, 'Comfort Food', 'Biryani'), (1, 'Comfort Food', 'Curry'), (1, 'Comfort Food', 'Beverages'),
  (1, 'Comfort Food', 'General'),
  (2, 'Light & Fresh', 'South Indian'), (2, 'Light & Fresh', 'Juices'), (2, 'Light & Fresh', 'Beverages'),
  (2, 'Light & Fresh', 'Snacks'), (2, 'Light & Fresh', 'Salad'), (2, 'Light & Fresh', 'Desserts'),
  (3, 'Spicy Adventure', 'Biryani'), (3, 'Spicy Adventure', 'North Indian'), (3, 'Spicy Adventure', 'Arabian'),
  (3, 'Spicy Adventure', 'Chinese'), (3, 'Spicy Adventure', 'Punjabi'), (3, 'Spicy Adventure', 'Chettinad'),
  (3, 'Spicy Adventure', 'Indian'),
  (4, 'Sweet Craving', 'Bakery'), (4, 'Sweet Craving', 'Desserts'), (4, 'Sweet Craving', 'Juices'),
  (4, 'Sweet Craving', 'Beverages'), (4, 'Sweet Craving', 'Sweets'),
  (5, 'Quick Bite', 'Fast Food'), (5, 'Quick Bite', 'Juices'), (5, 'Quick Bite', 'Snacks'),
  (5, 'Quick Bite', 'Chinese'), (5, 'Quick Bite', 'Beverages'), (5, 'Quick Bite', 'South Indian'),
  (5, 'Quick Bite', 'Bakery'),
  (6, 'Celebrating', 'Biryani'), (6, 'Celebrating', 'North Indian'), (6, 'Celebrating', 'Arabian'),
  (6, 'Celebrating', 'Bakery'), (6, 'Celebrating', 'Desserts'), (6, 'Celebrating', 'Chinese'),
  (6, 'Celebrating', 'Indian'))
SELECT d.item_id, d.item_name, d.category,
       coalesce(list(m.mood ORDER BY m.pos) FILTER (WHERE m.mood IS NOT NULL), []) AS moods
FROM dim_food_item d LEFT JOIN moods m ON m.category = d.category
GROUP BY 1, 2, 3
