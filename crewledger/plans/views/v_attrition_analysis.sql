-- Department and job are those that the event fact was built with. A filter of at most 2^20 words
-- drops the stayers' reviews at the scan. Exits and reviews are then reduced to one row per
-- employee and day, so the timeline of even the busiest employee is short.
WITH exits AS (
    SELECT * FROM {fact_workforce_events} WHERE is_any_term
), leavers AS (
    SELECT xxhash64(employee_id) & 1048575 AS word,
           bit_or(shiftleft(1L, int(shiftrightunsigned(xxhash64(employee_id), 58)))) AS bits
    FROM exits
    GROUP BY ALL
), happenings AS (
    SELECT /*+ BROADCAST(leavers) */ employee_id, review_date AS day, false AS is_exit,
           struct(review_date, rating_id, performance_rating, potential_flag) AS review
    FROM {fact_performance_ratings}
    SEMI JOIN leavers ON word = (xxhash64(employee_id) & 1048575)
                     AND getbit(bits, int(shiftrightunsigned(xxhash64(employee_id), 58))) = 1
    WHERE review_date IS NOT NULL AND employee_id IS NOT NULL
    UNION ALL
    SELECT employee_id, event_date, true, NULL FROM exits
), timelines AS (
    SELECT employee_id, day, bool_or(is_exit) AS is_exit,
           max(max(review)) OVER (
               PARTITION BY employee_id ORDER BY day
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS review
    FROM happenings
    GROUP BY employee_id, day
), known AS (
    SELECT employee_id, day, review, gender, manager_id,
           12L * (year(day) - year(hire_date)) + month(day) - month(hire_date) AS tenure_months
    FROM timelines LEFT JOIN {stg_employees_current} USING (employee_id)
    WHERE is_exit
)
SELECT event_id, exits.employee_id, event_date AS exit_date,
       trunc(event_date, 'month') AS exit_month, event_type AS exit_type,
       is_regrettable, is_voluntary_term, is_involuntary_term,
       tenure_months, round(tenure_months / 12, 2) AS tenure_years,
       review.performance_rating AS last_performance_rating,
       review.potential_flag AS last_potential_flag,
       dept_id, known.gender, manager_id,
       job_level, job_family, is_critical_role, skill_scarcity_tier
FROM exits
LEFT JOIN known ON known.employee_id = exits.employee_id AND day <=> event_date
LEFT JOIN {dim_job} jobs ON jobs.job_id = exits.job_id
