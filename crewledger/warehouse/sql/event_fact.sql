SELECT v.*, dept_id, job_id, location_id, gender, perf_tier AS performance_tier
FROM (${stage_events}) v LEFT JOIN employees USING (employee_id)
