WITH headers AS (
    SELECT table_name, string_agg(column_name, ',' ORDER BY position) AS header, count(*) AS width
    FROM (${raw_columns}) GROUP BY ALL
)
SELECT table_name, header, count(column_name) // width AS row_count,
       count(column_name) - count(nullif(value, '')) AS empty_fields, 0::BIGINT AS differing_rows
FROM headers LEFT JOIN (${raw_cells}) USING (table_name)
GROUP BY table_name, header, width
