WITH RECURSIVE reads(relation, input) AS (
    SELECT relation, unnest(inputs) FROM (VALUES
        ('stg_employees_current', ['employees']),
        ('stg_workforce_events', ['workforce_events']),
        ('stg_compensation', ['compensation']),
        ('stg_performance_ratings', ['performance_ratings']),
        ('stg_survey_responses', ['survey_responses']),
        ('stg_succession_plan', ['succession_plan']),
        ('dim_department', ['departments']),
        ('dim_job', ['jobs']),
        ('dim_location', ['locations']),
        ('dim_date', ['fact_workforce_events']),
        ('dim_employee_snapshot', ['stg_employees_current']),
        ('fact_workforce_events', ['stg_employees_current', 'stg_workforce_events']),
        ('fact_compensation_snapshot', ['stg_employees_current', 'stg_compensation', 'dim_job']),
        ('fact_performance_ratings', ['stg_employees_current', 'stg_performance_ratings']),
        ('fact_survey_responses', ['stg_employees_current', 'stg_survey_responses']),
        ('v_monthly_hires', ['workforce_events']),
        ('v_workforce_overview',
         ['stg_employees_current', 'dim_job', 'dim_date', 'dim_department', 'fact_workforce_events']),
        ('v_attrition_analysis',
         ['stg_employees_current', 'dim_job', 'fact_workforce_events', 'fact_performance_ratings']),
        ('v_attrition_features',
         ['stg_employees_current', 'dim_job', 'fact_survey_responses', 'succession_plan'])
    ) t(relation, inputs)
), failing(name) AS MATERIALIZED (
    FROM (
        SELECT table_name FROM (${source_tests}) WHERE NOT passed
        UNION SELECT replace('stg_' || table_name, 'employees', 'employees_current')
              FROM (${staging_tests}) WHERE NOT passed
        UNION SELECT table_name FROM (${core_tests}) WHERE NOT passed
        UNION SELECT 'v_attrition_features' FROM (${feature_contract_check}) WHERE NOT passed
        UNION SELECT 'v_attrition_features' FROM (${survey_coverage_check}) WHERE NOT passed
    )
), skipped(name) AS (
    SELECT relation FROM reads JOIN failing ON input = name
    UNION SELECT relation FROM reads JOIN skipped ON input = name
)
SELECT relation, status, if(status = 'skipped', NULL, row_count) AS row_count
FROM (
    SELECT *, CASE WHEN relation IN (FROM skipped) THEN 'skipped'
                   WHEN relation IN (FROM failing) THEN 'failed' ELSE 'passed' END AS status
    FROM (${warehouse_build})
)
