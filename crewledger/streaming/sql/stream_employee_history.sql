SELECT employee_id, job_id, COLUMNS('_safe'), valid_from, valid_to FROM (${employee_history})
