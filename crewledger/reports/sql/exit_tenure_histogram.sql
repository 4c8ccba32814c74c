SELECT (floor(tenure_months / 6) * 6)::BIGINT AS bin_start_months, count(*) AS exits
FROM (${attrition_analysis}) GROUP BY ALL
