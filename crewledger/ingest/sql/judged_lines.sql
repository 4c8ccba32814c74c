WITH faults AS (
    SELECT line_id,
           arg_min(column_name, position) FILTER (is_required AND text IS NULL) AS missing,
           arg_min(column_name, position) FILTER (column_name <> 'exit_date' AND text IS NOT NULL AND NOT
               CASE data_type WHEN 'BIGINT' THEN is_bigint WHEN 'DOUBLE' THEN is_double
                              WHEN 'BOOLEAN' THEN is_boolean WHEN 'DATE' THEN is_date END) AS misfit
    FROM (${line_values}) JOIN (${raw_columns}) USING (table_name, width, position)
    GROUP BY line_id
)
SELECT l.*,
       CASE WHEN f.line_id IS NULL THEN 'malformed' WHEN missing IS NOT NULL THEN 'missing_required'
            WHEN misfit IS NOT NULL THEN 'bad_value' END AS reason,
       ifnull(missing, misfit) AS column_name
FROM (${split_lines}) l LEFT JOIN faults f ON f.line_id = l.line_id
WHERE line_no <> 1 AND line_text <> '' AND table_name IN (SELECT table_name FROM (${raw_columns}))
