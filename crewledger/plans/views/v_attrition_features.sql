-- Answers and plans are reduced to one row per employee before they meet the roster.
WITH signals AS (
    SELECT employee_id,
           avg(CASE WHEN is_promoter THEN 1 WHEN is_detractor THEN -1 ELSE 0 END) AS mean_vote,
           avg(engagement_score) AS engagement_score,
           avg(manager_relationship_score) AS manager_relationship_score
    FROM {fact_survey_responses}
    WHERE survey_date <= DATE '{snapshot_date}'
    GROUP BY employee_id
), plans AS (
    SELECT employee_id, max(struct(succession_id, successor_readiness_count)) AS in_force
    FROM {succession_plan}
    GROUP BY employee_id
), roster AS (
    SELECT *, DATE '{snapshot_date}' AS snapshot_date FROM {stg_employees_current}
)
SELECT employee_id, snapshot_date,
       12L * (year(snapshot_date) - year(hire_date)) + month(snapshot_date) - month(hire_date)
           AS tenure_months,
       string(performance_tier) AS performance_tier, compa_ratio, is_critical_role,
       ifnull(in_force.successor_readiness_count, 0) AS successor_count,
       bigint(round(datediff(snapshot_date, birth_date) / 365.25D)) AS age_at_window_close,
       gender, bigint(round(mean_vote * 100)) AS enps, engagement_score, manager_relationship_score,
       (exit_type = 'term_voluntary' AND exit_date <= add_months(snapshot_date, 12)) IS TRUE
           AS voluntary_exit_label
FROM roster
LEFT JOIN plans USING (employee_id)
LEFT JOIN signals USING (employee_id)
LEFT JOIN {dim_job} USING (job_id)
WHERE hire_date <= snapshot_date AND (exit_date IS NULL OR exit_date > snapshot_date)
