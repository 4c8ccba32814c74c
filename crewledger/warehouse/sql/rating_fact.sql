SELECT r.*, dept_id, job_id, gender
FROM (${stage_ratings}) r LEFT JOIN employees USING (employee_id)
