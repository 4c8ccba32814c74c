SELECT ifnull(s.month_start, f.month_start) AS month_start,
       ifnull(s.dept_id, f.dept_id) AS dept_id,
       (SELECT dept_name FROM departments d WHERE d.dept_id = ifnull(s.dept_id, f.dept_id)) AS dept_name,
       ifnull(s.job_level, f.job_level) AS job_level,
       ifnull(s.job_family, f.job_family) AS job_family,
       ifnull(COLUMNS('count|net_change'), 0)
FROM (${monthly_headcount}) s
FULL JOIN (${monthly_flows}) f
       ON s.month_start = f.month_start AND s.dept_id = f.dept_id AND s.job_level = f.job_level
      AND s.job_family IS NOT DISTINCT FROM f.job_family
