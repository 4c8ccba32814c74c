WITH activity AS (
    SELECT 1 AS stage, * FROM (WITH employees AS (FROM mirror_employees) FROM (${monthly_headcount}))
    UNION ALL BY NAME
    SELECT unnest([2, 3]) AS stage, * FROM (${monthly_headcount})
    UNION ALL BY NAME
    SELECT unnest([1, 2]) AS stage, *
    FROM (WITH employees AS (FROM mirror_employees) FROM (${monthly_flows}))
    UNION ALL BY NAME
    SELECT 3 AS stage, * FROM (${monthly_flows})
), leavers AS (
    SELECT stage, exit_month, if(stage = 3, e.dept_id, m.dept_id) AS dept_id,
           date_diff('month', if(stage = 1, m.hire_date, e.hire_date), x.exit_date) AS tenure_months
    FROM (SELECT unnest([1, 2, 3]) AS stage, * FROM (${terminations})) x
    LEFT JOIN employees e USING (employee_id)
    LEFT JOIN mirror_employees m USING (employee_id)
)
SELECT stage::BIGINT AS stage, month_start, dept_id,
       ifnull(sum(headcount), 0)::BIGINT AS headcount,
       ifnull(sum(hire_count), 0)::BIGINT AS hires,
       ifnull(sum(total_term_count), 0)::BIGINT AS exits,
       (
           SELECT avg(tenure_months) FROM leavers l
           WHERE l.stage = a.stage AND exit_month = a.month_start
             AND l.dept_id IS NOT DISTINCT FROM a.dept_id
       ) AS avg_tenure_months
FROM activity a
GROUP BY a.stage, a.month_start, a.dept_id
