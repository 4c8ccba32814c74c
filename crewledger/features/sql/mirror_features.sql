WITH roster AS (FROM mirror_employees), snapshots(d) AS (VALUES (DATE '2025-01-01'))
${feature_rows}
