SELECT 'department' AS dimension, dept_id AS member_id, dept_name AS member_name,
       NULL::VARCHAR AS member_type, NULL::VARCHAR AS member_group
FROM departments
UNION ALL SELECT 'job', job_id, job_title, job_level, job_family FROM jobs
UNION ALL SELECT 'location', * FROM locations
UNION ALL VALUES ('department', '__NO_DEPT__', 'Sentinel — source NULL', NULL, NULL),
                 ('location', '__NO_LOC__', 'Sentinel — source NULL', 'UNKNOWN', 'UNKNOWN')
