SELECT date_trunc('quarter', survey_date)::DATE AS quarter_start, dept_id, count(*) AS responses,
       count(*) FILTER (is_promoter) AS promoters, count(*) FILTER (is_detractor) AS detractors,
       (promoters - detractors) / responses * 100 AS enps, avg(engagement_score) AS avg_engagement
FROM (SELECT DISTINCT * FROM (${survey_fact})) WHERE survey_date IS NOT NULL
GROUP BY 1, 2
