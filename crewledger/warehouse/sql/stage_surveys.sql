SELECT * EXCLUDE (engagement_score, manager_relationship_score),
       response_category = 'PROMOTER' AS is_promoter,
       response_category = 'DETRACTOR' AS is_detractor,
       response_category = 'PASSIVE' AS is_passive,
       engagement_score, manager_relationship_score
FROM survey_responses
