SELECT date_trunc('month', min(event_date) FILTER (event_type = 'hire'))::DATE AS observation_window_start,
       last_day(max(event_date)) AS observation_window_end
FROM workforce_events
