SELECT month_start, dept_id, job_level, job_family,
       count(*) FILTER (is_hire) AS hire_count,
       count(*) FILTER (is_voluntary_term) AS voluntary_term_count,
       count(*) FILTER (is_involuntary_term) AS involuntary_term_count,
       voluntary_term_count + involuntary_term_count AS total_term_count,
       hire_count - total_term_count AS net_change
FROM (${observed_events}) LEFT JOIN jobs USING (job_id)
GROUP BY 1, 2, 3, 4
