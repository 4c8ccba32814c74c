SELECT exit_month, count(*) FILTER (is_voluntary_term AND is_regrettable) AS regrettable,
       count(*) FILTER (is_voluntary_term AND is_regrettable IS NOT TRUE) AS other_voluntary,
       count(*) FILTER (is_involuntary_term) AS involuntary, count(*) AS exits
FROM (${terminations}) GROUP BY ALL
