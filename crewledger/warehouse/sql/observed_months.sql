SELECT m::DATE AS month_start
FROM range(DATE '2022-01-01', DATE '2028-01-01', INTERVAL 1 MONTH) t(m)
JOIN (${observation_window}) ON m BETWEEN observation_window_start AND observation_window_end
