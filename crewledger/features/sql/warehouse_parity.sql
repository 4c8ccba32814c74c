WITH side_a AS (WITH mart AS (${attrition_features})
${mart_profile}),
side_b AS (WITH mart AS (${mirror_features})
${mart_profile}),
paired AS (
    SELECT *, regexp_matches(metric, 'table_name|snapshot_date') AS is_text,
           if(regexp_matches(metric, 'avg|std|rate|compa'), 'relative', 'exact') AS rule
    FROM (SELECT COLUMNS(*)::VARCHAR FROM side_a) UNPIVOT INCLUDE NULLS (a FOR metric IN (COLUMNS(*)))
    JOIN (FROM (SELECT COLUMNS(*)::VARCHAR FROM side_b)
          UNPIVOT INCLUDE NULLS (b FOR metric IN (COLUMNS(*)))) USING (metric)
)
SELECT metric, rule, try_cast(a AS DOUBLE) AS a_value, try_cast(b AS DOUBLE) AS b_value,
       if(is_text, a, NULL) AS a_text, if(is_text, b, NULL) AS b_text,
       CASE WHEN rule = 'exact' AND a IS NOT DISTINCT FROM b THEN 'PASS'
            WHEN rule = 'relative' AND abs(ifnull(a_value, 0) - ifnull(b_value, 0))
                                       / greatest(abs(ifnull(a_value, 0)), 1e-12) < 0.001 THEN 'PASS'
            ELSE 'MISMATCH'
       END AS verdict
FROM paired
