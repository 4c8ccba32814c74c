SELECT m::DATE AS month_start,
       coalesce((SELECT ifnull(x.dept_id, '__NO_DEPT__') FROM roster_extracts x
                 WHERE x.employee_id = e.employee_id AND extracted_at <= m
                 ORDER BY extracted_at DESC LIMIT 1),
                (SELECT ifnull(x.dept_id, '__NO_DEPT__') FROM roster_extracts x
                 WHERE x.employee_id = e.employee_id ORDER BY extracted_at LIMIT 1),
                e.dept_id, '__NO_DEPT__') AS dept_id_safe,
       count(*) AS headcount
FROM generate_series(DATE '2024-05-01', DATE '2026-03-01', INTERVAL 1 MONTH) t(m)
JOIN employees e ON hire_date <= m AND (exit_date IS NULL OR exit_date > m)
GROUP BY 1, 2
