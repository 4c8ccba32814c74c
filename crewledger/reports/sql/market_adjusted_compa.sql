WITH ratios AS (
    SELECT comp_id, employee_id, c.compa_ratio AS stored_ratio,
           salary / nullif(band_midpoint, 0) AS plain_ratio,
           salary / (nullif(band_midpoint, 0) * pow(1.03, (effective_date - hire_date) / 365.25)) AS grown
    FROM compensation c LEFT JOIN employees USING (employee_id) LEFT JOIN jobs USING (job_id)
)
SELECT * EXCLUDE (grown), round_even(round(grown * 10000, 9), 0) / 10000 AS market_ratio FROM ratios
