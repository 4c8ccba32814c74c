SELECT e.employee_id, d AS snapshot_date, place.*, j.is_critical_role, pay.*,
       (SELECT rating FROM performance_ratings r
        WHERE r.employee_id = e.employee_id AND review_date <= d
        ORDER BY review_date DESC, rating_id DESC LIMIT 1) AS performance_rating,
       (SELECT avg(engagement_score) FROM survey_responses s
        WHERE s.employee_id = e.employee_id AND survey_date <= d) AS engagement_score,
       ifnull(exit_type = 'term_voluntary' AND exit_date <= d + INTERVAL 12 MONTH, false)
           AS voluntary_exit_label
FROM employees e
JOIN (VALUES (DATE '2024-07-01'), (DATE '2024-10-01'), (DATE '2025-01-01')) t(d)
  ON hire_date <= d AND (exit_date IS NULL OR exit_date > d)
LEFT JOIN LATERAL (
    SELECT x.job_id, x.dept_id, x.manager_id FROM roster_extracts x
    WHERE x.employee_id = e.employee_id AND extracted_at::DATE <= d
    ORDER BY extracted_at DESC LIMIT 1
) place ON true
LEFT JOIN LATERAL (
    SELECT salary, c.compa_ratio FROM compensation c
    WHERE c.employee_id = e.employee_id AND effective_date <= d
    ORDER BY effective_date DESC, comp_id DESC LIMIT 1
) pay ON true
LEFT JOIN jobs j ON j.job_id = place.job_id
