SELECT last_performance_rating, count(*) AS exits,
       count(*) FILTER (is_voluntary_term AND is_regrettable) AS regrettable_exits,
       avg(tenure_months) AS avg_tenure_months
FROM (${attrition_analysis}) GROUP BY ALL
