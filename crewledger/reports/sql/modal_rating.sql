SELECT employee_id, rating AS modal_rating FROM performance_ratings WHERE rating IS NOT NULL
GROUP BY employee_id, rating
QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY count(*) DESC, rating) = 1
