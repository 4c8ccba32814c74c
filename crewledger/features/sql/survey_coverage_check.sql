SELECT count(engagement_score) AS non_null_count, count(*) AS total,
       100 * non_null_count / nullif(total, 0) AS coverage_pct,
       (coverage_pct < 60) IS NOT TRUE AS passed
FROM (${attrition_features})
