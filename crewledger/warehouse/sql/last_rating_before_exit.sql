SELECT event_id, employee_id, exit_date, last_performance_rating, last_potential_flag
FROM (${attrition_analysis})
