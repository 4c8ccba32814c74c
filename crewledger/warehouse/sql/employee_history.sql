WITH seen AS (
    SELECT DISTINCT * EXCLUDE (extracted_at, dept_id, manager_id, location_id),
           ifnull(dept_id, '__NO_DEPT__') AS dept_id_safe,
           ifnull(manager_id, '__NO_MGR__') AS manager_id_safe,
           ifnull(location_id, '__NO_LOC__') AS location_id_safe,
           extracted_at AS valid_from
    FROM roster_extracts
), opened AS (
    SELECT * FROM seen
    WINDOW w AS (PARTITION BY employee_id ORDER BY valid_from)
    QUALIFY row_number() OVER w = 1
         OR job_id IS DISTINCT FROM lag(job_id) OVER w
         OR dept_id_safe <> lag(dept_id_safe) OVER w
         OR manager_id_safe <> lag(manager_id_safe) OVER w
         OR location_id_safe <> lag(location_id_safe) OVER w
)
SELECT *,
       ifnull(strftime(lead(valid_from) OVER (PARTITION BY employee_id ORDER BY valid_from),
                       '%Y-%m-%d %H:%M:%S'), '9999-12-31 00:00:00') AS valid_to
FROM opened
