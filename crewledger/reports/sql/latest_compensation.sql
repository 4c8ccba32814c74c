SELECT DISTINCT employee_id, last_value(COLUMNS(* EXCLUDE (employee_id)) IGNORE NULLS) OVER history
FROM compensation
WINDOW history AS (PARTITION BY employee_id ORDER BY effective_date NULLS FIRST, comp_id
                   ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
