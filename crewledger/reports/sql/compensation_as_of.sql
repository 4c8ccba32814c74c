SELECT employee_id, * EXCLUDE (employee_id) FROM compensation
WHERE effective_date <= DATE '2025-01-01'
QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY effective_date DESC, comp_id DESC) = 1
