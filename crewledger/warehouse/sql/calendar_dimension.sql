SELECT d::DATE AS date_day, year(d) AS year, quarter(d) AS quarter_of_year, month(d) AS month_of_year,
       date_trunc('month', d)::DATE AS month_start,
       date_trunc('quarter', d)::DATE AS quarter_start,
       date_trunc('year', d)::DATE AS year_start,
       strftime(d, '%b %Y') AS month_label, year(d) || '-Q' || quarter(d) AS quarter_label,
       dayofweek(d) + 1 AS day_of_week, dayname(d) AS day_name, isodow(d) > 5 AS is_weekend,
       d >= observation_window_start AND d <= observation_window_end AS is_in_observation_window,
       w.*
FROM range(DATE '2022-01-01', DATE '2028-01-01', INTERVAL 1 DAY) t(d)
LEFT JOIN (${observation_window}) w ON true
