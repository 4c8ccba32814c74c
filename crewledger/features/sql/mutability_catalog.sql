WITH filled AS (
    UNPIVOT (SELECT 'employee_history' AS relation, count(COLUMNS(* EXCLUDE (valid_from, valid_to)))
             FROM (${employee_history}))
    ON COLUMNS(* EXCLUDE relation) INTO NAME column_name VALUE non_null_rows
), filled_features AS (
    UNPIVOT (SELECT 'attrition_features' AS relation, count(COLUMNS(*)) FROM (${attrition_features}))
    ON COLUMNS(* EXCLUDE relation) INTO NAME column_name VALUE non_null_rows
)
SELECT relation, column_name,
       CASE WHEN column_name LIKE '%date' THEN 'date'
            WHEN column_name IN ('is_critical_role', 'voluntary_exit_label') THEN 'boolean'
            WHEN column_name LIKE '%score' OR column_name = 'compa_ratio' THEN 'double'
            WHEN column_name LIKE 'age%' OR column_name IN ('tenure_months', 'successor_count', 'enps')
                THEN 'bigint'
            ELSE 'string'
       END AS data_type,
       CASE WHEN column_name = 'voluntary_exit_label' THEN 'label'
            WHEN column_name IN ('job_id', 'dept_id_safe', 'location_id_safe', 'tenure_months',
                                 'is_critical_role') THEN 'slowly_mutable'
            WHEN column_name IN ('employee_id', 'snapshot_date', 'age_at_window_close', 'gender')
              OR (relation = 'employee_history' AND column_name <> 'manager_id_safe') THEN 'immutable'
            ELSE 'mutable'
       END AS mutability,
       non_null_rows
FROM (FROM filled UNION ALL FROM filled_features)
