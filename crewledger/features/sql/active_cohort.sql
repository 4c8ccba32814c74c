SELECT employee_id, snapshot_date, tenure_months, age_at_window_close, voluntary_exit_label
FROM (${attrition_features})
