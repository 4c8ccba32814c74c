SELECT month_start, v.*
FROM (${event_fact}) v JOIN (${observed_months}) ON month_start = date_trunc('month', event_date)
