WITH placed AS (
    SELECT *
    FROM employee_job_history
    JOIN job_title USING (title_id)
    JOIN employee USING (emp_id)
    JOIN department USING (dept_id)
    JOIN office_location AS o (location_id, location_nm, office_city, office_state)
        USING (location_id)
    LEFT JOIN education_level USING (edu_id)
), source AS (
    SELECT emp_id, start_dt, count(*) OVER (PARTITION BY emp_id, start_dt) AS n,
           [emp_nm, email, hire_dt::VARCHAR, job_title, salary::DECIMAL(12, 2)::VARCHAR,
            department_nm, manager, end_dt::VARCHAR, location, address, city, state,
            education_lvl] AS cells
    FROM hr_staging
), replica AS (
    SELECT emp_id, start_dt, count(*) OVER (PARTITION BY emp_id, start_dt) AS n,
           [emp_nm, email, hire_dt::VARCHAR, title_nm, salary::VARCHAR, dept_nm, manager_nm,
            end_dt::VARCHAR, location_nm, address, city, state, edu_level] AS cells
    FROM placed
), pairs AS (
    SELECT s.n + r.n AS n, s.cells AS staged, r.cells AS stored
    FROM (SELECT DISTINCT ON (emp_id, start_dt) * FROM source) s
    JOIN (SELECT DISTINCT ON (emp_id, start_dt) * FROM replica) r USING (emp_id, start_dt)
)
SELECT column_name, (SELECT count(*) FROM pairs
                     WHERE n = 2 AND staged[place] IS DISTINCT FROM stored[place]) AS mismatches
FROM unnest(['emp_nm', 'email', 'hire_dt', 'job_title', 'salary', 'department_nm', 'manager',
             'end_dt', 'location', 'address', 'city', 'state', 'education_lvl'])
     WITH ORDINALITY AS compared (column_name, place)
UNION ALL SELECT 'only_in_source', count(*) FROM source ANTI JOIN replica USING (emp_id, start_dt)
UNION ALL SELECT 'only_in_replica', count(*) FROM replica ANTI JOIN source USING (emp_id, start_dt)
UNION ALL SELECT 'ambiguous', coalesce(sum(n), 0)::BIGINT FROM pairs WHERE n > 2
