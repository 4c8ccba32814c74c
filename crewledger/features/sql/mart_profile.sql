-- Expects the relation "mart".
SELECT 'v_attrition_features' AS table_name, count(*) AS row_count,
       count(DISTINCT employee_id) AS employee_count,
       min(snapshot_date) AS min_snapshot_date, max(snapshot_date) AS max_snapshot_date,
       count(*) FILTER (voluntary_exit_label) AS label_positive_count,
       avg(voluntary_exit_label::INT) AS label_positive_rate,
       min(COLUMNS('^(tenure_months|compa_ratio|age|successor_count)')) AS 'min_\1',
       max(COLUMNS('^(tenure_months|compa_ratio|age|successor_count)')) AS 'max_\1',
       avg(COLUMNS('^(tenure_months|compa_ratio|age|successor_count)')) AS 'avg_\1',
       stddev_samp(COLUMNS('^(tenure_months|compa_ratio|age)')) AS 'std_\1',
       count(*) FILTER (gender = 'M') AS count_gender_m,
       count(*) FILTER (gender = 'F') AS count_gender_f,
       count(*) FILTER (gender = 'NB') AS count_gender_nb,
       count(*) FILTER (is_critical_role) AS count_critical_role
FROM mart
