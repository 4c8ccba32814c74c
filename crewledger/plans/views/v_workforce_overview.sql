-- Headcount is a running sum of +1 and -1 steps, so no employee is paired with every month. Both
-- sides are summed before they meet the jobs, so no job is a hot key.
WITH observed AS (
    SELECT ifnull(min(month_start), DATE '1970-01-01') AS first_month,
           ifnull(add_months(max(month_start), 1), DATE '1970-01-01') AS end_month
    FROM {dim_date}
    WHERE is_in_observation_window
), spans AS (
    SELECT dept_id, job_id,
           greatest(last_day(hire_date - 1) + 1, (SELECT first_month FROM observed)) AS from_month,
           least(last_day(exit_date - 1) + 1, (SELECT end_month FROM observed)) AS to_month
    FROM {stg_employees_current}
    WHERE hire_date IS NOT NULL
), steps AS (
    SELECT dept_id, job_id, month, sum(step) AS step
    FROM spans LATERAL VIEW stack(2, from_month, 1, to_month, -1) AS month, step
    WHERE from_month < to_month
    GROUP BY ALL
), levels AS (
    SELECT dept_id, job_level, job_family, month,
           sum(sum(step)) OVER in_order AS headcount,
           add_months(lead(month) OVER in_order, -1) AS last_month
    FROM steps LEFT JOIN {dim_job} USING (job_id)
    GROUP BY dept_id, job_level, job_family, month
    WINDOW in_order AS (PARTITION BY dept_id, job_level, job_family ORDER BY month)
), flows AS (
    SELECT trunc(event_date, 'month') AS month_start, dept_id, job_id,
           count_if(is_hire) AS hires,
           count_if(is_voluntary_term) AS resignations,
           count_if(is_involuntary_term) AS dismissals
    FROM {fact_workforce_events}
    WHERE event_date >= (SELECT first_month FROM observed)
      AND event_date < (SELECT end_month FROM observed)
    GROUP BY ALL
), sides AS (
    -- Nothing says that the stock and flow of an unknown department or level are the same people.
    SELECT month_start, dept_id, job_level, job_family,
           dept_id IS NULL OR job_level IS NULL AS kept_apart,
           headcount, 0L AS hires, 0L AS resignations, 0L AS dismissals
    FROM (SELECT * FROM levels WHERE headcount > 0)
    LATERAL VIEW explode(sequence(month, last_month, INTERVAL 1 MONTH)) AS month_start
    UNION ALL
    SELECT month_start, dept_id, job_level, job_family, false, 0L, hires, resignations, dismissals
    FROM flows LEFT JOIN {dim_job} USING (job_id)
), totals AS (
    SELECT month_start, dept_id, job_level, job_family,
           sum(headcount) AS headcount,
           sum(hires) AS hire_count,
           sum(resignations) AS voluntary_term_count,
           sum(dismissals) AS involuntary_term_count,
           sum(resignations + dismissals) AS total_term_count
    FROM sides
    GROUP BY month_start, dept_id, job_level, job_family, kept_apart
)
SELECT month_start, dept_id, dept_name, job_level, job_family, headcount, hire_count,
       voluntary_term_count, involuntary_term_count, total_term_count,
       hire_count - total_term_count AS net_change
FROM totals LEFT JOIN {dim_department} USING (dept_id)
