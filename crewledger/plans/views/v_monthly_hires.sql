SELECT trunc(event_date, 'month') AS hire_month, count(*) AS hire_count
FROM {workforce_events}
WHERE event_type = 'hire'
GROUP BY ALL
ORDER BY hire_month
