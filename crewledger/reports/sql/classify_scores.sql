SELECT *, category = stored_category AS agrees
FROM (
    SELECT 'survey' AS source, survey_id AS record_id, enps_score AS score,
           response_category AS stored_category,
           CASE WHEN enps_score > 8 THEN 'PROMOTER' WHEN enps_score IN (7, 8) THEN 'PASSIVE'
                WHEN enps_score < 7 THEN 'DETRACTOR' END AS category
    FROM survey_responses
    UNION ALL
    SELECT 'rating', rating_id, rating, potential_flag,
           CASE WHEN rating BETWEEN 1 AND 5 THEN ['LOW', 'LOW', 'MID', 'HIGH', 'HIGH'][rating] END
    FROM performance_ratings
)
