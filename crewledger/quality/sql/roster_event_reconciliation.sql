WITH roster AS (SELECT employee_id, event_type, event_date FROM (${events_from_roster})),
logged AS (SELECT employee_id, event_type, event_date FROM (${stage_events}) WHERE is_hire OR is_any_term)
SELECT *, 'roster' AS found_in FROM (FROM roster EXCEPT FROM logged)
UNION ALL SELECT *, 'log' FROM (FROM logged EXCEPT FROM roster)
