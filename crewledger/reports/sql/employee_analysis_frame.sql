SELECT employee_id, modal_rating, pay.compa_ratio AS latest_compa_ratio,
       employee_id IN (SELECT employee_id FROM (${terminations})) AS is_terminated
FROM employees JOIN (${modal_rating}) USING (employee_id) JOIN (${latest_compensation}) pay USING (employee_id)
WHERE pay.compa_ratio IS NOT NULL
