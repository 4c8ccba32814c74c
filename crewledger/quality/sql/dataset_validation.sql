SELECT ifnull(name, 'overall') AS family, count(*) AS checks, count(*) FILTER (verdict = 'FAIL') AS failed,
       count(*) FILTER (verdict = 'WARN') AS warned, failed = 0 AS passed
FROM (
    SELECT 'scalars' AS name, verdict FROM (${benchmark_check})
    UNION ALL SELECT 'distributions', verdict FROM (${distribution_check})
    UNION ALL SELECT 'survival', verdict FROM (${survival_summary})
    UNION ALL SELECT 'correlations', verdict FROM (${correlation_check})
    UNION ALL SELECT 'keys', verdict FROM (${orphan_keys})
)
GROUP BY ROLLUP (name)
