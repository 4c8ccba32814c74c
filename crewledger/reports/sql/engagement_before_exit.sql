WITH answers AS (
    SELECT *, date_diff('month', survey_date, exit_date) AS crossed
    FROM (${stage_surveys}) JOIN employees USING (employee_id)
    WHERE (exit_date IS NULL AND exit_type IS NULL AND survey_date IS NOT NULL)
       OR (exit_type = 'term_voluntary' AND survey_date < exit_date)
),
respondents AS (
    SELECT employee_id,
           (crossed - (survey_date + to_months(crossed::INT) > exit_date)::INT) // 3 AS quarters_before_exit,
           count(*) AS responses,
           (count(*) FILTER (is_promoter) - count(*) FILTER (is_detractor)) / count(*) * 100 AS enps,
           avg(engagement_score) AS engagement, avg(manager_relationship_score) AS rapport
    FROM answers GROUP BY ALL
)
SELECT quarters_before_exit, count(*) AS respondents, sum(responses)::BIGINT AS responses,
       avg(enps) AS enps, avg(engagement) AS engagement_score, avg(rapport) AS manager_relationship_score
FROM respondents GROUP BY ALL
