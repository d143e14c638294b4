WITH cleansed AS (
    SELECT emp_id, trim(emp_nm, ' ') AS emp_nm, trim(email, ' ') AS email,
           hire_dt::VARCHAR AS hire_dt, trim(department_nm, ' ') AS department_nm,
           nullif(trim(manager, ' '), '#N/A') AS manager, trim(location, ' ') AS location,
           trim(address, ' ') AS address,
           if(trim(city, ' ') = 'Minnapolis', 'Minneapolis', trim(city, ' ')) AS city, state,
           trim(education_lvl, ' ') AS education_lvl, row_number() OVER (
        PARTITION BY s.emp_id
        ORDER BY s.hire_dt DESC, s.start_dt DESC, s.emp_nm, s.email, s.job_title, s.salary,
                 s.department_nm, s.manager, s.end_dt, s.location, s.address, s.city, s.state,
                 s.education_lvl) = 1 AS kept
    FROM hr_staging s
    WHERE emp_id IS NOT NULL AND s.hire_dt IS NOT NULL
), cells AS (
    SELECT * FROM cleansed
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (emp_id, kept))))
), changed AS (
    SELECT column_name, emp_id
    FROM cells a JOIN cells b USING (emp_id, column_name)
    WHERE b.kept AND a.cell IS DISTINCT FROM b.cell
)
SELECT column_name, count(emp_id) AS rows_changed, count(DISTINCT emp_id) AS employees_changed
FROM unnest(['emp_nm', 'email', 'hire_dt', 'department_nm', 'manager', 'location', 'address',
             'city', 'state', 'education_lvl']) AS compared (column_name)
LEFT JOIN changed USING (column_name)
GROUP BY column_name
