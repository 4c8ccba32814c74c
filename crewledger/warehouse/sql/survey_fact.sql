SELECT s.* EXCLUDE (engagement_score, manager_relationship_score), dept_id, location_id, gender,
       engagement_score, manager_relationship_score
FROM (${stage_surveys}) s LEFT JOIN employees USING (employee_id)
