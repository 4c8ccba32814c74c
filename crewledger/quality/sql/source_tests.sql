SELECT table_name, column_name, rule, count(row_key) AS failures, failures = 0 AS passed
FROM (${source_offences}) GROUP BY 1, 2, 3
