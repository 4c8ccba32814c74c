SELECT employee_id, kind, step, (hire_date + to_months(step * months))::DATE AS due_date,
       CASE WHEN kind = 'review' THEN ['YEAR_END', 'MID'][step % 2 + 1] END AS cycle
FROM (
    SELECT *, unnest(range(1, (DATE '2026-03-31' - hire_date) // 28 // months + 2)) AS step
    FROM (SELECT *, unnest(['review', 'survey']) AS kind, unnest([6, 3]) AS months FROM employees)
)
WHERE due_date < DATE '2026-03-31' AND (exit_date IS NULL OR due_date < exit_date)
