SELECT CASE WHEN grouping(dept_id) = 0 THEN 'department' WHEN grouping(location_id) = 0 THEN 'location'
            WHEN grouping(gender) = 0 THEN 'gender' ELSE 'overall' END AS slice,
       coalesce(dept_id, location_id, gender) AS group_value, count(*) AS responses,
       count(*) FILTER (enps_score >= 9) AS promoters, count(*) FILTER (enps_score <= 6) AS detractors,
       (promoters - detractors) / nullif(responses, 0) * 100 AS enps
FROM survey_responses LEFT JOIN employees USING (employee_id)
GROUP BY GROUPING SETS ((), (dept_id), (location_id), (gender))
