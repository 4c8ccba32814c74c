WITH cells AS (${raw_cells}),
links AS (
    SELECT table_name, column_name,
           CASE column_name WHEN 'dept_id' THEN 'departments' WHEN 'job_id' THEN 'jobs'
                            WHEN 'location_id' THEN 'locations' ELSE 'employees' END AS parent
    FROM (${raw_columns}) WHERE position > 1 AND suffix(column_name, '_id') AND column_name <> 'pay_band_id'
), judged AS (
    SELECT table_name, column_name, value,
           if(EXISTS (FROM cells p WHERE p.table_name = parent AND p.row_key = c.value), NULL, value) AS orphan
    FROM links LEFT JOIN cells c USING (table_name, column_name)
)
SELECT table_name, column_name, count(value) AS checked_rows, count(DISTINCT orphan) AS orphan_values,
       array_to_string(min(DISTINCT orphan, 5), '|') AS examples,
       if(orphan_values = 0, 'PASS', 'FAIL') AS verdict
FROM judged GROUP BY 1, 2
