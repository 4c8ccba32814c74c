WITH good AS MATERIALIZED (
    SELECT line_id, fields AS f FROM (${judged_lines}) WHERE table_name = 'employees' AND reason IS NULL
)
SELECT line_id, f[1] AS employee_id, f[2] AS first_name, f[3] AS last_name, f[4] AS email,
       f[5]::DATE AS birth_date, f[6]::BIGINT AS age_at_hire, f[7]::DATE AS hire_date, f[8] AS job_id,
       f[9] AS gender, f[10] AS dept_id, f[11] AS location_id, f[12] AS manager_id,
       f[13]::BIGINT AS perf_tier, f[14]::DOUBLE AS compa_ratio,
       if(try_cast(f[15] AS DATE)::VARCHAR = f[15], try_cast(f[15] AS DATE), NULL) AS exit_date,
       f[16] AS exit_type
FROM good
