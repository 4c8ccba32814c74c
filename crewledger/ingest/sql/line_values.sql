SELECT *,
       regexp_full_match(text, '[+-]?[0-9]+') AND try_cast(text AS BIGINT) IS NOT NULL AS is_bigint,
       regexp_full_match(text, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AS is_double,
       lower(text) IN ('true', 'false') AS is_boolean,
       regexp_full_match(text, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND text >= '0001'
           AND try_cast(text AS DATE) IS NOT NULL AS is_date
FROM (
    SELECT line_id, table_name, len(fields) AS width, generate_subscripts(fields, 1) AS position,
           unnest(fields) AS text
    FROM (${split_lines}) WHERE line_no <> 1 AND line_text <> ''
)
