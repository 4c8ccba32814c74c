SELECT employee_id,
       round((count(*) FILTER (is_promoter) - count(*) FILTER (is_detractor)) / count(*) * 100)::BIGINT AS enps,
       avg(engagement_score) AS engagement_score,
       avg(manager_relationship_score) AS manager_relationship_score
FROM (${stage_surveys}) WHERE survey_date <= DATE '2025-01-01'
GROUP BY ALL
