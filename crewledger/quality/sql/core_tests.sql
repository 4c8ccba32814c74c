WITH core_rows(table_name, whole) AS (
    SELECT 'dim_date', to_json(t) FROM (${calendar_dimension}) t
    UNION ALL SELECT 'dim_job', to_json(t) FROM jobs t
    UNION ALL SELECT 'dim_department', to_json({dept_id: member_id, dept_name: member_name})
              FROM (${org_dimensions}) WHERE dimension = 'department'
    UNION ALL SELECT 'dim_location',
                     to_json({location_id: member_id, location_name: member_name, location_type: member_type})
              FROM (${org_dimensions}) WHERE dimension = 'location'
    UNION ALL SELECT 'fact_workforce_events', to_json(t) FROM (${event_fact}) t
    UNION ALL SELECT 'fact_compensation_snapshot', to_json(t) FROM (${compensation_fact}) t
    UNION ALL SELECT 'fact_performance_ratings', to_json(t) FROM (${rating_fact}) t
    UNION ALL SELECT 'fact_survey_responses', to_json(t) FROM (${survey_fact}) t
    UNION ALL SELECT 'dim_employee_snapshot', to_json(t) FROM (
        WITH roster_extracts AS (SELECT *, TIMESTAMP '2026-04-01' AS extracted_at FROM employees)
        FROM (${employee_history})) t
), cells AS (
    SELECT table_name, '' AS row_key, unnest(json_keys(whole)) AS column_name, whole ->> column_name AS value
    FROM core_rows
), required(table_name, columns) AS (VALUES
    ('dim_date', ['date_day', 'month_start', 'year']),
    ('dim_department', ['dept_id', 'dept_name']),
    ('dim_job', ['job_id', 'job_level', 'is_critical_role', 'band_midpoint']),
    ('dim_location', ['location_id', 'location_name', 'location_type']),
    ('fact_workforce_events', ['event_id', 'employee_id', 'event_date', 'event_type', 'is_regrettable']),
    ('fact_compensation_snapshot', ['comp_id', 'employee_id', 'effective_date', 'salary', 'compa_ratio']),
    ('fact_performance_ratings', ['rating_id', 'employee_id', 'review_date', 'performance_rating']),
    ('fact_survey_responses', ['survey_id', 'employee_id', 'survey_date', 'enps_score', 'response_category',
                               'engagement_score', 'manager_relationship_score']),
    ('dim_employee_snapshot', ['employee_id', 'hire_date', 'gender', 'birth_date', 'age_at_hire', 'job_id',
                               'dept_id_safe', 'manager_id_safe', 'location_id_safe'])
), declared(table_name, rule, columns) AS (
    SELECT table_name, 'not_null', columns FROM required
    UNION ALL SELECT table_name, 'unique', columns[:1] FROM required WHERE table_name <> 'dim_employee_snapshot'
    UNION ALL VALUES
        ('dim_employee_snapshot', 'accepted_values', ['gender']),
        ('dim_employee_snapshot', 'accepted_range', ['age_at_hire']),
        ('fact_survey_responses', 'accepted_range', ['engagement_score', 'manager_relationship_score'])
)
SELECT table_name, column_name, rule, count(row_key) AS failures, failures = 0 AS passed FROM (
${rule_offences}) GROUP BY 1, 2, 3
