SELECT employee_id, count(*) AS responses, max(survey_date) AS last_survey_date,
       round((count(*) FILTER (is_promoter) - count(*) FILTER (is_detractor)) / count(*) * 100)::BIGINT AS enps,
       avg(engagement_score) AS engagement_score,
       avg(manager_relationship_score) AS manager_relationship_score
FROM (SELECT DISTINCT * FROM (${stage_surveys})) WHERE survey_date IS NOT NULL
GROUP BY ALL
