WITH bins AS (
    SELECT bin, (63 + 7 * bin) / 100 AS lower_edge, (70 + 7 * bin) / 100 AS upper_edge
    FROM range(1, 11) t(bin)
)
SELECT bins.*, count(compa_ratio) AS employees
FROM bins
LEFT JOIN (${latest_compensation})
       ON (bin = 1 OR compa_ratio >= lower_edge) AND (bin = 10 OR compa_ratio < upper_edge)
GROUP BY ALL
