WITH pay AS (
    SELECT *, dense_rank() OVER (PARTITION BY employee_id ORDER BY effective_date) AS turn
    FROM compensation WHERE effective_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY employee_id, effective_date ORDER BY comp_id DESC) = 1
        AND currency = 'USD' AND salary > 0
), changes AS (
    SELECT year(b.effective_date) AS pay_year, 100 * (b.salary / a.salary - 1) AS pct,
           (SELECT rating FROM performance_ratings r
            WHERE r.employee_id = b.employee_id AND review_date <= b.effective_date
            ORDER BY review_date DESC, rating_id DESC LIMIT 1) AS performance_rating
    FROM pay a JOIN pay b ON a.employee_id = b.employee_id AND b.turn = a.turn + 1
    WHERE a.salary <> b.salary
)
SELECT pay_year, performance_rating, count(*) AS changes, avg(pct) AS mean_raise_pct,
       median(pct) AS median_raise_pct
FROM changes GROUP BY ALL
