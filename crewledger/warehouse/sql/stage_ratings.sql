SELECT * RENAME (rating AS performance_rating) FROM performance_ratings
