SELECT l.table_name, l.file_name,
       count(j.line_id) - count(reason) AS loaded_rows, count(reason) AS quarantined_rows,
       count(*) - count(j.line_id) AS skipped_lines
FROM landing_lines l LEFT JOIN (${judged_lines}) j ON j.line_id = l.line_id
WHERE l.table_name IN (SELECT table_name FROM (${raw_columns}))
GROUP BY ALL
