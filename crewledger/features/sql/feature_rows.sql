-- Expects the relations "roster" and "snapshots(d)".
SELECT e.employee_id, d AS snapshot_date, date_diff('month', hire_date, d) AS tenure_months,
       perf_tier::VARCHAR AS performance_tier, compa_ratio, j.is_critical_role,
       ifnull(successor_readiness_count, 0) AS successor_count,
       round((d - birth_date) / 365.25::DOUBLE)::BIGINT AS age_at_window_close, gender, answers.*,
       ifnull(exit_type = 'term_voluntary' AND exit_date <= d + INTERVAL 12 MONTH, false)
           AS voluntary_exit_label
FROM roster e
JOIN snapshots ON hire_date <= d AND (exit_date IS NULL OR exit_date > d)
LEFT JOIN jobs j ON j.job_id = e.job_id
LEFT JOIN (${current_plans}) p ON p.employee_id = e.employee_id
LEFT JOIN LATERAL (
    SELECT round((count(*) FILTER (response_category = 'PROMOTER')
                  - count(*) FILTER (response_category = 'DETRACTOR'))
                 / nullif(count(*), 0) * 100)::BIGINT AS enps,
           avg(engagement_score) AS engagement_score,
           avg(manager_relationship_score) AS manager_relationship_score
    FROM survey_responses s WHERE s.employee_id = e.employee_id AND survey_date <= d
) answers ON true
