WITH declared AS (
    SELECT table_name, list(column_name ORDER BY position) AS names FROM (${raw_columns}) GROUP BY ALL
), delivered AS (
    SELECT table_name,
           bool_and(line_no <> 1 OR [lower(f) FOR f IN fields] IS NOT DISTINCT FROM names) AS headers_fit
    FROM (${split_lines}) JOIN declared USING (table_name) GROUP BY ALL
)
SELECT table_name, count(line_id) AS data_lines, count(reason) AS bad_lines,
       bad_lines = 0 AND headers_fit IS TRUE AS loaded, if(loaded, data_lines, 0) AS loaded_rows
FROM declared LEFT JOIN delivered USING (table_name) LEFT JOIN (${judged_lines}) USING (table_name)
GROUP BY table_name, headers_fit
