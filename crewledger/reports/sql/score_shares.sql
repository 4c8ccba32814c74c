WITH observed AS (
    SELECT 'modal_rating' AS measure, modal_rating AS value FROM (${modal_rating})
    UNION ALL SELECT 'enps_score', enps_score FROM survey_responses
), scales AS (
    SELECT 'modal_rating' AS measure, unnest(range(1, 6)) AS score
    UNION ALL SELECT 'enps_score', unnest(range(0, 11))
)
SELECT s.measure, score, count(*) FILTER (value = score) AS observations,
       observations / nullif(count(o.measure), 0) AS share
FROM scales s LEFT JOIN observed o ON o.measure = s.measure
GROUP BY 1, 2
