WITH held AS (
    SELECT employee_id, 'review' AS kind, review_date AS held_on FROM performance_ratings
    UNION ALL SELECT employee_id, 'survey', survey_date FROM survey_responses
), judged AS (
    SELECT *, EXISTS (FROM held h WHERE h.employee_id = s.employee_id AND h.kind = s.kind
                                    AND abs(held_on - due_date) <= 30) AS was_met
    FROM (${review_schedule}) s
)
SELECT kind, year(due_date) AS due_year, dept_id, count(*) AS due, count(*) FILTER (was_met) AS met,
       met / due AS met_rate
FROM judged JOIN employees USING (employee_id)
GROUP BY 1, 2, 3
