WITH spells AS (
    SELECT unnest(['department', 'level', 'tier']) AS segment,
           unnest([dept_id, job_level, perf_tier::VARCHAR]) AS segment_value,
           segment || ifnull('=' || segment_value, '') AS grp, tenure_months, exited
    FROM (${survival_durations}) JOIN employees USING (employee_id) LEFT JOIN jobs USING (job_id)
), sizes AS (
    SELECT grp, segment, segment_value, count(*) AS employees, count(*) FILTER (exited) AS exits
    FROM spells GROUP BY ALL
)
SELECT sizes.* EXCLUDE (grp), min(tenure_months) FILTER (round(survival, 12) <= 0.5) AS median_months,
       ifnull(arg_max(survival, tenure_months) FILTER (tenure_months <= 12), 1) AS survival_12,
       ifnull(arg_max(survival, tenure_months) FILTER (tenure_months <= 24), 1) AS survival_24,
       ifnull(arg_max(survival, tenure_months) FILTER (tenure_months <= 36), 1) AS survival_36
FROM sizes LEFT JOIN (
${survival_steps}) steps ON steps.grp = sizes.grp
GROUP BY ALL
