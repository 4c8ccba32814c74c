WITH months AS (${observed_months}),
items AS (
    SELECT i.*, job_level
    FROM (SELECT month_start, dept_id, job_id, true AS is_staff FROM (${employee_months})
          UNION ALL BY NAME
          SELECT month_start, dept_id, job_id, is_hire, is_any_term FROM (${observed_events})) i
    LEFT JOIN jobs USING (job_id)
), sliced AS (
    SELECT 'both' AS slice, * FROM items
    UNION ALL SELECT 'department', * REPLACE (NULL AS job_level) FROM items
    UNION ALL SELECT 'level', * REPLACE (NULL AS dept_id) FROM items
)
SELECT slice, dept_id, dept_name, job_level, headcount, avg_headcount, hires, exits,
       hires - exits AS net_change, exits / nullif(avg_headcount, 0) AS attrition_rate,
       hires / nullif(avg_headcount, 0) AS hiring_rate
FROM (
    SELECT slice, dept_id, job_level,
           count(*) FILTER (is_staff AND month_start = (SELECT max(month_start) FROM months)) AS headcount,
           count(is_staff) / (SELECT count(*) FROM months) AS avg_headcount,
           count(*) FILTER (is_hire) AS hires, count(*) FILTER (is_any_term) AS exits
    FROM sliced GROUP BY 1, 2, 3
) LEFT JOIN departments USING (dept_id)
