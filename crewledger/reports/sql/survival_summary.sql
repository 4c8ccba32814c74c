WITH stays AS (${survival_durations})
SELECT (SELECT count(*) FROM stays) AS employees, (SELECT count(*) FROM stays WHERE exited) AS exits,
       min(tenure_months) FILTER (round(survival, 12) <= 0.5) AS median_months,
       median_months / 12 AS median_years,
       ifnull(arg_max(survival, tenure_months) FILTER (tenure_months <= 12), 1) AS survival_12,
       ifnull(arg_max(survival, tenure_months) FILTER (tenure_months <= 24), 1) AS survival_24,
       ifnull(arg_max(survival, tenure_months) FILTER (tenure_months <= 36), 1) AS survival_36,
       CASE WHEN median_years IS NULL THEN 'WARN' WHEN abs(median_years - 2.4) <= 0.4 THEN 'PASS'
            ELSE 'FAIL' END AS verdict
FROM (${survival_curve})
