WITH months AS (
    SELECT m::DATE AS month_start, (m + INTERVAL 1 MONTH)::DATE AS next_start
    FROM generate_series(DATE '2023-04-01', DATE '2026-03-01', INTERVAL 1 MONTH) t(m)
), items AS (
    SELECT month_start, dept_id, 'opening' AS item FROM months
    JOIN employees ON hire_date <= month_start AND (exit_date IS NULL OR exit_date > month_start)
    UNION ALL
    SELECT month_start, dept_id, 'closing' FROM months
    JOIN employees ON hire_date <= next_start AND (exit_date IS NULL OR exit_date > next_start)
    UNION ALL
    SELECT month_start, dept_id, if(is_hire, 'hire', 'exit') FROM months
    JOIN (${event_fact}) ON event_date > month_start AND event_date <= next_start
    WHERE is_hire OR is_any_term
)
SELECT month_start, dept_id, count(*) FILTER (item = 'opening') AS opening,
       count(*) FILTER (item = 'hire') AS hires, count(*) FILTER (item = 'exit') AS exits,
       count(*) FILTER (item = 'closing') AS closing, closing - opening - hires + exits AS unexplained
FROM items GROUP BY 1, 2
