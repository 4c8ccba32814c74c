SELECT layer, relation, if(layer = 'core', 'table', 'view') AS kind, row_count
FROM (VALUES
    ('staging', 'stg_employees_current', (SELECT count(*) FROM employees)),
    ('staging', 'stg_workforce_events', (SELECT count(*) FROM workforce_events)),
    ('staging', 'stg_compensation', (SELECT count(*) FROM compensation)),
    ('staging', 'stg_performance_ratings', (SELECT count(*) FROM performance_ratings)),
    ('staging', 'stg_survey_responses', (SELECT count(*) FROM survey_responses)),
    ('staging', 'stg_succession_plan', (SELECT count(*) FROM succession_plan)),
    ('core', 'dim_department', (SELECT count(*) + 1 FROM departments)),
    ('core', 'dim_location', (SELECT count(*) + 1 FROM locations)),
    ('core', 'dim_job', (SELECT count(*) FROM jobs)),
    ('core', 'dim_date', DATE '2028-01-01' - DATE '2022-01-01'),
    ('core', 'dim_employee_snapshot', (SELECT count(*) FROM employees)),
    ('core', 'fact_workforce_events', (SELECT count(*) FROM workforce_events)),
    ('core', 'fact_compensation_snapshot', (SELECT count(*) FROM compensation)),
    ('core', 'fact_performance_ratings', (SELECT count(*) FROM performance_ratings)),
    ('core', 'fact_survey_responses', (SELECT count(*) FROM survey_responses)),
    ('marts', 'v_monthly_hires', (SELECT count(*) FROM (${monthly_hires}))),
    ('marts', 'v_workforce_overview', (SELECT count(*) FROM (${workforce_overview}))),
    ('marts', 'v_attrition_analysis', (SELECT count(*) FROM (${attrition_analysis}))),
    ('marts', 'v_attrition_features', (SELECT count(*) FROM (${attrition_features})))
) t(layer, relation, row_count)
