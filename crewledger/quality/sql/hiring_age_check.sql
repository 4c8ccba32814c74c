SELECT employee_id, age_at_hire, hire_date - birth_date AS days_to_hire,
       age_at_hire < 18 AS stated_under_age, (days_to_hire < 6574) IS TRUE AS dates_under_age
FROM employees WHERE stated_under_age OR dates_under_age
