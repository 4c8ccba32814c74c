SELECT table_name, row_key, unnest(json_keys(whole)) AS column_name, whole ->> column_name AS value
FROM (
    SELECT 'departments', dept_id, to_json(t) FROM departments t
    UNION ALL SELECT 'jobs', job_id, to_json(t) FROM jobs t
    UNION ALL SELECT 'locations', location_id, to_json(t) FROM locations t
    UNION ALL SELECT 'employees', employee_id, to_json(t) FROM employees t
    UNION ALL SELECT 'workforce_events', event_id, to_json(t) FROM workforce_events t
    UNION ALL SELECT 'compensation', comp_id, to_json(t) FROM compensation t
    UNION ALL SELECT 'performance_ratings', rating_id, to_json(t) FROM performance_ratings t
    UNION ALL SELECT 'survey_responses', survey_id, to_json(t) FROM survey_responses t
    UNION ALL SELECT 'succession_plan', succession_id, to_json(t) FROM succession_plan t
) r(table_name, row_key, whole)
