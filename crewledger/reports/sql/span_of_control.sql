SELECT manager_id, count(*) AS direct_reports, avg(count(*)) OVER () AS mean_span
FROM employees WHERE manager_id IS NOT NULL GROUP BY manager_id
