WITH loaded AS MATERIALIZED (
    SELECT table_name, line_id, fields AS f FROM (${judged_lines}) WHERE reason IS NULL
    QUALIFY line_id = max(line_id) OVER (PARTITION BY table_name, fields[1])
), employees AS (
    FROM (${employee_file_ingest}) SEMI JOIN loaded USING (line_id)
), workforce_events AS (
    SELECT f[2] AS employee_id, try_cast(f[3] AS DATE) AS event_date, f[4] AS event_type
    FROM loaded WHERE table_name = 'workforce_events'
), jobs AS (
    SELECT f[1] AS job_id, f[3] AS job_level, f[4] AS job_family FROM loaded WHERE table_name = 'jobs'
), departments AS (
    SELECT f[1] AS dept_id, f[2] AS dept_name FROM loaded WHERE table_name = 'departments'
)
${workforce_overview}
