WITH answers AS (
    SELECT date_trunc('quarter', survey_date)::DATE AS quarter_start, count(*) AS responses,
           (count(*) FILTER (is_promoter) - count(*) FILTER (is_detractor)) / count(*) * 100 AS enps
    FROM (${stage_surveys}) WHERE date_trunc('month', survey_date)::DATE IN (${observed_months})
    GROUP BY ALL
), turnover AS (
    SELECT date_trunc('quarter', month_start)::DATE AS quarter_start, sum(exits)::BIGINT AS exits,
           avg(headcount) AS avg_headcount
    FROM (${headcount_trend}) GROUP BY ALL
)
SELECT quarter_start, ifnull(responses, 0) AS responses, enps, exits, avg_headcount,
       exits / nullif(avg_headcount, 0) AS attrition_rate
FROM turnover LEFT JOIN answers USING (quarter_start)
