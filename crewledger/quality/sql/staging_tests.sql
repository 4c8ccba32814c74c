WITH renamed(column_name, new_name) AS (
    VALUES ('perf_tier', 'performance_tier'), ('rating', 'performance_rating')
), cells AS (
    SELECT * REPLACE (ifnull(new_name, column_name) AS column_name)
    FROM (${raw_cells}) LEFT JOIN renamed USING (column_name)
), staged AS (
    SELECT table_name, position, ifnull(new_name, column_name) AS name
    FROM (${raw_columns}) LEFT JOIN renamed USING (column_name)
    WHERE table_name NOT IN ('departments', 'jobs', 'locations')
), declared(table_name, rule, columns) AS (
    SELECT table_name, 'unique', [name] FROM staged WHERE position = 1
    UNION ALL
    SELECT table_name, 'not_null', [name] FROM staged WHERE table_name <> 'employees' AND name <> 'pay_band_id'
    UNION ALL VALUES
        ('employees', 'not_null',
         ['employee_id', 'hire_date', 'gender', 'job_id', 'performance_tier', 'compa_ratio']),
        ('employees', 'accepted_values', ['gender', 'performance_tier', 'exit_type']),
        ('workforce_events', 'accepted_values', ['event_type']),
        ('compensation', 'accepted_values', ['currency']),
        ('performance_ratings', 'accepted_values', ['performance_rating', 'review_cycle', 'potential_flag']),
        ('survey_responses', 'accepted_values', ['response_category']),
        ('survey_responses', 'accepted_range', ['engagement_score', 'manager_relationship_score'])
)
SELECT table_name, column_name, rule, count(row_key) AS failures, failures = 0 AS passed FROM (
${rule_offences}) GROUP BY 1, 2, 3
