WITH RECURSIVE walk(employee_id, reached, next_id, path) AS (
    SELECT employee_id, employee_id, manager_id, [employee_id] FROM employees
    UNION ALL
    SELECT w.employee_id, m.employee_id, m.manager_id, list_append(path, m.employee_id)
    FROM walk w JOIN employees m ON m.employee_id = next_id
    WHERE NOT list_contains(path, next_id)
)
SELECT employee_id, reached, next_id, len(path) - 1 AS steps FROM walk
