SELECT employee_id, left_on IS NOT NULL AS exited, ifnull(left_on, log_end) - hire_date AS days,
       round(days / 30.44::DOUBLE, 1) AS tenure_months
FROM (
    SELECT employee_id, hire_date, (SELECT max(event_date) FROM workforce_events) AS log_end,
           (SELECT min(x.exit_date) FROM (${terminations}) x
            WHERE x.employee_id = e.employee_id AND x.exit_date >= hire_date) AS left_on
    FROM employees e
)
WHERE days >= 0
