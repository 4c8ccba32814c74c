WITH headers AS (
    SELECT table_name, len(fields) AS width, generate_subscripts(fields, 1) AS position,
           lower(unnest(fields)) AS column_name
    FROM (FROM (${split_lines}) WHERE line_no = 1 QUALIFY line_id = min(line_id) OVER (PARTITION BY table_name))
)
SELECT table_name, column_name,
       CASE WHEN suffix(column_name, '_date') THEN 'date'
            WHEN bool_and(is_bigint) FILTER (text IS NOT NULL) THEN 'bigint'
            WHEN bool_and(is_double) THEN 'double'
            WHEN bool_and(is_boolean) THEN 'boolean'
            ELSE 'string'
       END AS data_type,
       count(line_id) AS row_count,
       row_count - if(data_type = 'date', count(*) FILTER (is_date), count(text)) AS null_count
FROM headers LEFT JOIN (${line_values}) USING (table_name, width, position)
GROUP BY table_name, column_name
