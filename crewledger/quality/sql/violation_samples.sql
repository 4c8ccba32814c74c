SELECT table_name, column_name, rule, row_number() OVER (of_rule ORDER BY row_key) AS sample_rank,
       row_key, count(*) OVER of_rule AS offending_keys
FROM (SELECT DISTINCT * FROM (${source_offences}) WHERE row_key IS NOT NULL)
WINDOW of_rule AS (PARTITION BY table_name, column_name, rule)
QUALIFY sample_rank <= 5
