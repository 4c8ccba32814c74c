SELECT employee_id, * EXCLUDE (employee_id) FROM compensation WHERE effective_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY effective_date DESC, comp_id DESC) = 1
