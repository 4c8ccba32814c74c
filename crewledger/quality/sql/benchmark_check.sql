WITH pay AS (${latest_compensation}), leavers AS (${terminations}),
metrics(metric, value, target, allowed) AS (VALUES
    ('annual_attrition',
     (SELECT count(*) FROM leavers) / (SELECT nullif(count(*), 0) FROM employees) / 3,
     0.145::DOUBLE, 0.03::DOUBLE),
    ('regrettable_share',
     (SELECT if(count(*) = 0, 0, avg(is_regrettable::INT)) FROM leavers WHERE is_voluntary_term), 0.3, 0.05),
    ('enps', (SELECT enps FROM (${enps_by_group}) WHERE slice = 'overall'), 34, 5),
    ('compa_mean', (SELECT avg(compa_ratio) FROM pay), 1, 0.05),
    ('compa_std', (SELECT stddev_samp(compa_ratio) FROM pay), 0.1, 0.03),
    ('span_of_control', (SELECT ifnull(max(mean_span), 0) FROM (${span_of_control})), 6.5, NULL)
)
SELECT *, CASE WHEN metric = 'span_of_control' THEN 'INFO'
               WHEN abs(value - target) <= 0.8 * allowed THEN 'PASS'
               WHEN abs(value - target) <= allowed THEN 'WARN' ELSE 'FAIL' END AS verdict
FROM metrics
