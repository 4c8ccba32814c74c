SELECT m::DATE AS month_start, dept_id, count(*) AS headcount, count(paid) AS paid_headcount,
       ifnull(sum(paid), 0) / 12 AS monthly_cost
FROM (
    SELECT m, dept_id,
           (SELECT if(currency = 'USD' AND salary > 0, salary, NULL) FROM compensation c
            WHERE c.employee_id = e.employee_id AND effective_date <= m
            ORDER BY effective_date DESC, comp_id DESC LIMIT 1) AS paid
    FROM generate_series(DATE '2023-04-01', DATE '2026-03-01', INTERVAL 1 MONTH) t(m)
    JOIN employees e ON hire_date <= m AND (exit_date IS NULL OR exit_date > m)
)
GROUP BY ALL
