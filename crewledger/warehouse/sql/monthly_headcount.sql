SELECT month_start, dept_id, job_level, job_family, count(*) AS headcount
FROM (${employee_months}) LEFT JOIN jobs USING (job_id)
GROUP BY ALL
