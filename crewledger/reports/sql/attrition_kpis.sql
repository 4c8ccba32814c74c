SELECT *, voluntary_exits / nullif(avg_headcount, 0) AS voluntary_rate,
       involuntary_exits / nullif(avg_headcount, 0) AS involuntary_rate
FROM (
    SELECT count(*) FILTER (is_voluntary_term) AS voluntary_exits,
           count(*) FILTER (is_involuntary_term) AS involuntary_exits,
           avg(tenure_months) AS avg_tenure_months,
           avg(is_regrettable::INT) FILTER (is_voluntary_term) AS regrettable_share,
           (SELECT avg(headcount) FROM (${headcount_trend})) AS avg_headcount
    FROM (${attrition_analysis}) WHERE exit_month IN (${observed_months})
)
