WITH frame AS (${employee_analysis_frame}),
observed(pair, x, y) AS (
    SELECT 'rating_vs_compa', modal_rating, latest_compa_ratio FROM frame
    UNION ALL SELECT 'rating_vs_exit', modal_rating, is_terminated::INT FROM frame
    UNION ALL SELECT 'rating_vs_regrettable', modal_rating, is_regrettable::INT
              FROM frame JOIN workforce_events USING (employee_id)
              WHERE event_type = 'term_voluntary' AND is_regrettable IS NOT NULL
), ranked AS (
    SELECT pair,
           rank() OVER (PARTITION BY pair ORDER BY x) + (count(*) OVER (PARTITION BY pair, x) - 1) / 2 AS rx,
           rank() OVER (PARTITION BY pair ORDER BY y) + (count(*) OVER (PARTITION BY pair, y) - 1) / 2 AS ry
    FROM observed
), measured AS (
    SELECT pair, sign, count(rx) AS n, if(n >= 10, nullif(corr(rx, ry), 'nan'), NULL) AS rho
    FROM (VALUES ('rating_vs_exit', -1), ('rating_vs_compa', 1), ('rating_vs_regrettable', 1)) t(pair, sign)
    LEFT JOIN ranked USING (pair) GROUP BY pair, sign
)
SELECT pair, n, rho,
       -- Without correlation, r has a density proportional to (1 - r^2)^((n - 4) / 2).
       (SELECT sum((r >= abs(rho))::INT * pow(1 - r * r, (n - 4) / 2)) / sum(pow(1 - r * r, (n - 4) / 2))
        FROM (SELECT (i + 0.5) / 100000 AS r FROM range(100000) t(i))) < 0.05 AS significant,
       CASE WHEN n < 10 THEN 'SKIP' WHEN rho * sign > 0.05 THEN 'PASS' ELSE 'FAIL' END AS verdict
FROM measured
