SELECT DISTINCT event_id, problem, employee_id, event_date, event_type
FROM (
    SELECT v.*,
           unnest([if(event_date < hire_date, 'before_hire', NULL),
                   if(on_the_day > 1, 'same_day', NULL),
                   if(e.employee_id IS NULL, 'unknown_employee', NULL)]) AS problem
    FROM (SELECT *, count(event_date) OVER (PARTITION BY employee_id, event_date) AS on_the_day
          FROM workforce_events) v
    LEFT JOIN employees e ON e.employee_id = v.employee_id
)
WHERE problem IS NOT NULL
