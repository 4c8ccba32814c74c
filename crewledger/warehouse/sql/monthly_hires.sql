SELECT date_trunc('month', event_date)::DATE AS hire_month, count(*) AS hire_count
FROM workforce_events WHERE event_type = 'hire' GROUP BY ALL
