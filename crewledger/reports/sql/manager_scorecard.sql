WITH opinions AS (
    SELECT employee_id, avg(manager_relationship_score) AS rapport,
           avg(CASE WHEN is_promoter THEN 100 WHEN is_detractor THEN -100 ELSE 0 END) AS score
    FROM (${stage_surveys}) WHERE survey_date BETWEEN DATE '2025-04-01' AND DATE '2026-03-31'
    GROUP BY ALL
), members AS (
    SELECT *,
           hire_date <= DATE '2026-03-31' AND ifnull(exit_date > DATE '2026-03-31', true) AS stays,
           exit_type = 'term_voluntary'
               AND exit_date BETWEEN DATE '2025-04-01' AND DATE '2026-03-31' AS resigned
    FROM employees WHERE manager_id IS NOT NULL AND (stays OR resigned)
)
SELECT manager_id, count(*) FILTER (stays) AS team_size, count(*) FILTER (resigned) AS resignations,
       count(score) AS respondents, if(respondents >= 5, avg(score), NULL) AS enps,
       if(count(rapport) >= 5, avg(rapport), NULL) AS manager_relationship_score
FROM members LEFT JOIN opinions USING (employee_id)
GROUP BY manager_id
