WITH seen AS (
    SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY extracted_at) AS turn,
           list_position(['IC1', 'IC2', 'M1', 'M2', 'Director', 'VP+'], job_level) AS seniority
    FROM (SELECT DISTINCT * FROM roster_extracts) LEFT JOIN jobs USING (job_id)
), steps AS (
    SELECT b.extracted_at AS moved_at, ifnull(a.dept_id, '__NO_DEPT__') AS from_dept,
           ifnull(b.dept_id, '__NO_DEPT__') AS to_dept, b.seniority > a.seniority AS rose,
           a.dept_id IS DISTINCT FROM b.dept_id AS new_dept,
           a.job_id IS DISTINCT FROM b.job_id AS new_job,
           a.manager_id IS DISTINCT FROM b.manager_id AS new_manager,
           a.location_id IS DISTINCT FROM b.location_id AS new_location
    FROM seen a JOIN seen b ON a.employee_id = b.employee_id AND b.turn = a.turn + 1
)
SELECT moved_at, from_dept, to_dept, count(*) AS moves, count(*) FILTER (new_job) AS job_changes,
       count(*) FILTER (rose) AS promotions, count(*) FILTER (new_manager) AS manager_changes,
       count(*) FILTER (new_location) AS location_changes
FROM steps WHERE new_dept OR new_job OR new_manager OR new_location
GROUP BY ALL
