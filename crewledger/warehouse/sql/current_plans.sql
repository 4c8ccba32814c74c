SELECT * FROM succession_plan p
WHERE succession_id = (SELECT max(succession_id) FROM succession_plan WHERE employee_id = p.employee_id)
