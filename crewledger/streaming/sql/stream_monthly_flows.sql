SELECT date_trunc('month', event_date)::DATE AS month_start, dept_id,
       count(*) FILTER (is_hire) AS hire_count,
       count(*) FILTER (is_voluntary_term) AS voluntary_term_count,
       count(*) FILTER (is_involuntary_term) AS involuntary_term_count,
       sum(if(is_hire, 1, -1))::BIGINT AS net_change
FROM (SELECT DISTINCT * FROM (${event_fact}))
WHERE event_date IS NOT NULL AND (is_hire OR is_any_term)
GROUP BY ALL
