SELECT c.*, dept_id, job_id, location_id, gender, job_level, job_family, band_midpoint
FROM compensation c LEFT JOIN employees USING (employee_id) LEFT JOIN jobs USING (job_id)
