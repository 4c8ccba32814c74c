WITH pay AS (
    FROM compensation WHERE effective_date <= DATE '2026-03-31'
    QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY effective_date DESC, comp_id DESC) = 1
)
SELECT dept_id, job_level, count(*) AS employees, avg(pay.compa_ratio) AS mean_ratio,
       median(pay.compa_ratio) AS median_ratio
FROM employees JOIN pay USING (employee_id) LEFT JOIN jobs USING (job_id)
WHERE hire_date <= DATE '2026-03-31' AND (exit_date IS NULL OR exit_date > DATE '2026-03-31')
  AND pay.compa_ratio IS NOT NULL
GROUP BY ALL
