WITH roster AS (FROM employees),
snapshots AS (
    SELECT q::DATE AS d FROM generate_series(DATE '2023-04-01', DATE '2025-01-01', INTERVAL 3 MONTH) t(q)
)
${feature_rows}
