SELECT employee_id, status, if(status LIKE '%loop', NULL, reached) AS root_id,
       if(status LIKE '%loop', NULL, steps) AS depth
FROM (
    SELECT *, CASE WHEN next_id IS NULL THEN 'top'
                   WHEN next_id NOT IN (SELECT employee_id FROM employees) THEN 'broken'
                   WHEN next_id = employee_id THEN 'in_loop'
                   ELSE 'below_loop'
              END AS status
    FROM (${reporting_paths})
    QUALIFY steps = max(steps) OVER (PARTITION BY employee_id)
)
