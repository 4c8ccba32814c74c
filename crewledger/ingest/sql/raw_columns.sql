SELECT table_name, column_name, ordinal_position AS position, data_type,
       ordinal_position = 1 OR column_name IN ('employee_id', 'birth_date', 'age_at_hire') AS is_required,
       count(*) OVER (PARTITION BY table_name) AS width
FROM information_schema.columns
WHERE table_name IN ('departments', 'jobs', 'locations', 'employees', 'workforce_events', 'compensation',
                     'performance_ratings', 'survey_responses', 'succession_plan')
