SELECT event_id, employee_id, event_date AS exit_date,
       date_trunc('month', event_date)::DATE AS exit_month, event_type AS exit_type,
       is_regrettable, is_voluntary_term, is_involuntary_term
FROM (${stage_events}) WHERE is_any_term
