WITH roster AS (FROM employees), snapshots(d) AS (VALUES (DATE '2024-07-01'))
SELECT * EXCLUDE (tenure_months, is_critical_role, age_at_window_close, gender) FROM (
${feature_rows})
