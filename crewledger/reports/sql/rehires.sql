SELECT DISTINCT h.event_id, h.employee_id, event_date AS rehire_date, exit_date, exit_type,
       event_date - exit_date AS days_away
FROM workforce_events h
JOIN LATERAL (
    SELECT exit_date, exit_type FROM (${terminations}) x
    WHERE x.employee_id = h.employee_id AND exit_date < h.event_date
    ORDER BY exit_date DESC, x.event_id DESC LIMIT 1
) ON event_type = 'hire'
