WITH cells AS (${raw_cells}),
declared(table_name, rule, columns) AS (
    SELECT table_name, unnest(['unique', 'not_null']), [column_name] FROM (${raw_columns}) WHERE position = 1
    UNION ALL
    SELECT table_name, unnest(['relationships', 'not_null']), [column_name]
    FROM (${raw_columns}) WHERE position = 2 AND column_name = 'employee_id'
    UNION ALL VALUES
        ('employees', 'not_null', ['hire_date', 'job_id', 'gender', 'birth_date', 'age_at_hire']),
        ('employees', 'relationships', ['job_id', 'dept_id', 'location_id']),
        ('employees', 'accepted_values', ['gender']),
        ('employees', 'accepted_range', ['age_at_hire']),
        ('workforce_events', 'not_null', ['event_date', 'event_type']),
        ('workforce_events', 'accepted_values', ['event_type']),
        ('compensation', 'not_null', ['effective_date']),
        ('performance_ratings', 'not_null', ['review_date']),
        ('performance_ratings', 'accepted_values', ['review_cycle', 'potential_flag']),
        ('survey_responses', 'not_null', ['survey_date']),
        ('survey_responses', 'accepted_values', ['response_category'])
)
FROM (
${rule_offences})
