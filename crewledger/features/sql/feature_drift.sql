WITH widths(feature, width) AS (
    VALUES ('tenure_months', 6::DOUBLE), ('age_at_window_close', 5), ('compa_ratio', 0.07), ('enps', 20),
           ('engagement_score', 0.5), ('manager_relationship_score', 0.5), ('performance_tier', NULL),
           ('is_critical_role', NULL), ('successor_count', NULL), ('gender', NULL),
           ('voluntary_exit_label', NULL)
), cells AS (
    FROM (SELECT snapshot_date, COLUMNS(* EXCLUDE (employee_id, snapshot_date))::VARCHAR FROM (${feature_backfill}))
    UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (snapshot_date))))
), binned AS (
    SELECT snapshot_date AS day, feature,
           if(width IS NULL, value, (floor(round(try_cast(value AS DOUBLE) / width, 6)) + 0)::VARCHAR) AS bin
    FROM cells JOIN widths USING (feature)
), wanted AS (
    SELECT q::DATE AS snapshot_date, feature
    FROM generate_series(DATE '2023-04-01', DATE '2025-01-01', INTERVAL 3 MONTH) t(q), widths
    WHERE q <> DATE '2024-01-01'
), counts AS (
    SELECT snapshot_date, feature, replace(bin, '-0.0', '0.0') AS bin,
           count(*) FILTER (day = snapshot_date) AS n, count(*) FILTER (day <> snapshot_date) AS trained
    FROM wanted JOIN binned USING (feature) WHERE day IN (snapshot_date, DATE '2024-01-01') GROUP BY ALL
), scaled AS (
    SELECT *, (n + 1e-10) / sum(n + 1e-10) OVER w AS p, (trained + 1e-10) / sum(trained + 1e-10) OVER w AS q
    FROM counts WINDOW w AS (PARTITION BY snapshot_date, feature)
)
SELECT snapshot_date, feature, coalesce(sum(n), 0)::BIGINT AS row_count,
       coalesce(sum(n) FILTER (bin IS NULL), 0)::BIGINT AS null_rows,
       if(sum(n) > 0 AND sum(trained) > 0,
          sqrt(abs(sum(p * ln(2 * p / (p + q)) + q * ln(2 * q / (p + q)))) / 2), NULL) AS distance,
       CASE WHEN distance < 0.12 THEN 'PASS' WHEN distance >= 0.12 THEN 'FAIL' ELSE 'SKIP' END AS verdict
FROM wanted LEFT JOIN scaled USING (snapshot_date, feature) GROUP BY snapshot_date, feature
