WITH side_a AS (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM (${attrition_features}))
    UNPIVOT INCLUDE NULLS (a FOR name IN (COLUMNS(* EXCLUDE employee_id)))
), side_b AS (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM (${mirror_features}))
    UNPIVOT INCLUDE NULLS (b FOR name IN (COLUMNS(* EXCLUDE employee_id)))
)
SELECT employee_id, 'changed' AS status, string_agg(name, ',' ORDER BY name) AS changed_columns
FROM side_a JOIN side_b USING (employee_id, name)
WHERE CASE WHEN (name = 'compa_ratio' OR name LIKE '%score') AND a IS NOT NULL AND b IS NOT NULL
           THEN abs(a::DOUBLE - b::DOUBLE) / greatest(abs(a::DOUBLE), 1e-12) >= 0.001
           ELSE a IS DISTINCT FROM b
      END
GROUP BY ALL
UNION SELECT employee_id, 'only_a', NULL FROM side_a ANTI JOIN side_b USING (employee_id)
UNION SELECT employee_id, 'only_b', NULL FROM side_b ANTI JOIN side_a USING (employee_id)
