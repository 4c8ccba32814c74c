SELECT ifnull(y::VARCHAR, 'all') AS period, arg_max(t.headcount, month_start) AS headcount,
       avg(t.headcount) AS avg_headcount, sum(t.hires)::BIGINT AS hires, sum(t.exits)::BIGINT AS exits,
       sum(t.net_change)::BIGINT AS net_change,
       sum(t.exits) / nullif(avg_headcount, 0) AS attrition_rate,
       sum(t.hires) / nullif(avg_headcount, 0) AS hiring_rate
FROM (SELECT *, year(month_start) AS y FROM (${headcount_trend})) t
GROUP BY ROLLUP (y)
HAVING count(*) > 0
