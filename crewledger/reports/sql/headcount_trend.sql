WITH staff AS (${employee_months}), flows AS (${observed_events})
SELECT m.month_start,
       (SELECT count(*) FROM staff s WHERE s.month_start = m.month_start) AS headcount,
       (SELECT count(*) FROM flows f WHERE f.month_start = m.month_start AND is_hire) AS hires,
       (SELECT count(*) FROM flows f WHERE f.month_start = m.month_start AND is_any_term) AS exits,
       (SELECT count(*) FILTER (is_hire) - count(*) FILTER (is_any_term)
        FROM flows f WHERE f.month_start = m.month_start) AS net_change
FROM (${observed_months}) m
