SELECT month_start, e.*
FROM (${observed_months})
JOIN employees e ON hire_date <= month_start AND (exit_date IS NULL OR exit_date > month_start)
