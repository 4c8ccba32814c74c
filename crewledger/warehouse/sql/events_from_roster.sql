SELECT 'HIRE:' || employee_id AS event_id, employee_id, true AS is_hire, hire_date AS event_date,
       'hire' AS event_type, false AS is_regrettable
FROM employees WHERE hire_date >= DATE '2023-04-01'
UNION ALL
SELECT 'EXIT:' || employee_id, employee_id, false, exit_date, exit_type,
       CASE WHEN exit_type = 'term_voluntary' THEN NULL ELSE false END
FROM employees WHERE exit_date IS NOT NULL
