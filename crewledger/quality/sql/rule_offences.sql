-- Expects "cells" and "declared(table_name, rule, columns)". Gives each rule at least one row.
WITH rules AS (SELECT table_name, unnest(columns) AS column_name, rule FROM declared),
accepted(column_name, codes) AS (VALUES
    ('gender', ['M', 'F', 'NB']),
    ('event_type', ['hire', 'terminate', 'promote', 'dept_change', 'mgr_change', 'comp_change',
                    'term_voluntary', 'term_involuntary']),
    ('exit_type', ['term_voluntary', 'term_involuntary']),
    ('performance_tier', ['1', '2', '3', '4', '5']),
    ('performance_rating', ['1', '2', '3', '4', '5']),
    ('currency', ['USD']),
    ('review_cycle', ['MID', 'YEAR_END']),
    ('potential_flag', ['LOW', 'MID', 'HIGH']),
    ('response_category', ['PROMOTER', 'PASSIVE', 'DETRACTOR'])
), parents(column_name, value, is_known) AS (
    SELECT 'employee_id', employee_id, true FROM employees
    UNION SELECT 'job_id', job_id, true FROM jobs
    UNION SELECT 'dept_id', dept_id, true FROM departments
    UNION SELECT 'location_id', location_id, true FROM locations
), offences AS (
    SELECT table_name, column_name, rule, row_key
    FROM cells JOIN rules USING (table_name, column_name)
    LEFT JOIN accepted USING (column_name) LEFT JOIN parents USING (column_name, value)
    WHERE CASE WHEN value IS NULL THEN rule = 'not_null'
               WHEN rule = 'accepted_values' THEN NOT list_contains(codes, value)
               WHEN rule = 'relationships' THEN is_known IS NULL
               WHEN rule = 'accepted_range' AND column_name = 'age_at_hire'
                   THEN value::DOUBLE NOT BETWEEN 18 AND 70
               WHEN rule = 'accepted_range' THEN value::DOUBLE NOT BETWEEN 1 AND 5
          END
    UNION ALL
    SELECT table_name, column_name, 'unique', value FROM cells GROUP BY ALL HAVING count(value) > 1
)
FROM rules LEFT JOIN offences USING (table_name, column_name, rule)
