WITH versions AS (
    SELECT *, valid_from = min(valid_from) OVER (PARTITION BY employee_id) AS is_first,
           lead(valid_from) OVER (PARTITION BY employee_id ORDER BY valid_from) AS next_from
    FROM (${employee_history})
)
SELECT event_id, v.employee_id, event_date, event_type, valid_from, job_id, dept_id_safe,
       manager_id_safe, location_id_safe, event_date < valid_from AS before_history
FROM workforce_events v
LEFT JOIN versions h
       ON h.employee_id = v.employee_id AND event_date IS NOT NULL
      AND (is_first OR valid_from <= event_date) AND (next_from IS NULL OR event_date < next_from)
