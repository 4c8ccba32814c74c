SELECT x.*, date_diff('month', hire_date, x.exit_date) AS tenure_months,
       round(tenure_months / 12, 2) AS tenure_years, review.*,
       dept_id, gender, manager_id, j.* EXCLUDE (job_id, job_title, band_midpoint)
FROM (${terminations}) x
LEFT JOIN employees e USING (employee_id)
LEFT JOIN jobs j ON j.job_id = e.job_id
LEFT JOIN LATERAL (
    SELECT rating AS last_performance_rating, potential_flag AS last_potential_flag
    FROM performance_ratings r
    WHERE r.employee_id = x.employee_id AND review_date < x.exit_date
    ORDER BY review_date DESC, rating_id DESC LIMIT 1
) review ON true
