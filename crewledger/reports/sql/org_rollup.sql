SELECT reached AS manager_id, count(*) AS total_reports,
       count(*) FILTER (hire_date <= DATE '2026-03-31'
                        AND (exit_date IS NULL OR exit_date > DATE '2026-03-31')) AS active_reports,
       count(*) FILTER (exit_type = 'term_voluntary'
                        AND exit_date BETWEEN DATE '2025-04-01' AND DATE '2026-03-31') AS voluntary_exits,
       max(steps) AS levels_below
FROM (${reporting_paths}) JOIN employees USING (employee_id)
WHERE steps > 0
GROUP BY reached
