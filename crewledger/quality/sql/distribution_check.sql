WITH normal_masses AS (
    -- The normal density with mean 1 and deviation 0.1, summed over a fine grid.
    SELECT least(greatest(floor((x - 0.7) / 0.07) + 1, 1), 10) AS bin, sum(exp(-50 * (x - 1) ** 2)) AS mass
    FROM (SELECT (i + 0.5) / 200000 AS x FROM range(400000) t(i)) GROUP BY ALL
), bins AS (
    SELECT measure, observations, share AS seen,
           CASE WHEN measure = 'modal_rating' THEN [0.05, 0.15, 0.40, 0.30, 0.10][score]
                WHEN score <= 6 THEN 0.15 / 7 WHEN score <= 8 THEN 0.2 ELSE 0.225 END AS wanted
    FROM (${score_shares})
    UNION ALL
    SELECT 'compa_ratio', employees, employees, mass / sum(mass) OVER ()
    FROM (${compa_ratio_histogram}) JOIN normal_masses USING (bin)
), scaled AS (
    SELECT measure, observations AS n, (seen + 1e-10) / sum(seen + 1e-10) OVER w AS p,
           (wanted + 1e-10) / sum(wanted + 1e-10) OVER w AS q, (p + q) / 2 AS m
    FROM bins WINDOW w AS (PARTITION BY measure)
)
SELECT measure, sum(n)::BIGINT AS observations,
       if(observations > 0, sqrt((sum(p * ln(p / m)) + sum(q * ln(q / m))) / 2), NULL) AS distance,
       CASE WHEN distance < 0.12 THEN 'PASS' WHEN distance >= 0.12 THEN 'FAIL' ELSE 'SKIP' END AS verdict
FROM scaled GROUP BY measure
