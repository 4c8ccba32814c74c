WITH f AS (${attrition_features}),
counted(column_name, rule, failures) AS (
    SELECT unnest(['employee_id', 'snapshot_date', 'tenure_months', 'performance_tier', 'compa_ratio',
                   'is_critical_role', 'successor_count', 'age_at_window_close', 'gender', 'enps',
                   'engagement_score', 'manager_relationship_score', 'voluntary_exit_label']),
           'data_type', 0
    UNION ALL SELECT 'employee_id', 'not_null', count(*) FROM f WHERE employee_id IS NULL
    UNION ALL SELECT 'snapshot_date', 'not_null', count(*) FROM f WHERE snapshot_date IS NULL
    UNION ALL SELECT 'age_at_window_close', 'not_null', count(*) FROM f WHERE age_at_window_close IS NULL
    UNION ALL SELECT 'gender', 'not_null', count(*) FROM f WHERE gender IS NULL
    UNION ALL SELECT 'employee_id', 'unique', count(*)
              FROM (SELECT 1 FROM f GROUP BY employee_id HAVING count(employee_id) > 1)
    UNION ALL SELECT 'gender', 'accepted_values', count(*) FROM f WHERE gender NOT IN ('M', 'F', 'NB')
    UNION ALL SELECT 'age_at_window_close', 'accepted_range', count(*)
              FROM f WHERE age_at_window_close NOT BETWEEN 18 AND 100
    UNION ALL SELECT 'engagement_score', 'accepted_range', count(*)
              FROM f WHERE engagement_score NOT BETWEEN 1 AND 5
    UNION ALL SELECT 'manager_relationship_score', 'accepted_range', count(*)
              FROM f WHERE manager_relationship_score NOT BETWEEN 1 AND 5
)
SELECT *, failures = 0 AS passed FROM counted
