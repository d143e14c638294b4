WITH valid AS (
    SELECT * FROM hr_staging
    WHERE COLUMNS(* EXCLUDE (manager, end_dt, address, education_lvl)) IS NOT NULL
      AND salary BETWEEN -99999999 AND 99999999
), counts (table_name, rows_before, rows_added) AS (
    SELECT 'department', (SELECT count(*) FROM department), count(DISTINCT trim(department_nm, ' '))
    FROM valid ANTI JOIN department ON dept_nm = trim(department_nm, ' ')
    UNION ALL
    SELECT 'job_title', (SELECT count(*) FROM job_title), count(DISTINCT trim(v.job_title, ' '))
    FROM valid v ANTI JOIN job_title ON title_nm = trim(v.job_title, ' ')
    UNION ALL
    SELECT 'office_location', (SELECT count(*) FROM office_location),
           count(DISTINCT trim(location, ' '))
    FROM valid ANTI JOIN office_location ON location_nm = trim(location, ' ')
    UNION ALL
    SELECT 'education_level', (SELECT count(*) FROM education_level),
           count(DISTINCT trim(education_lvl, ' '))
    FROM valid ANTI JOIN education_level ON edu_level = trim(education_lvl, ' ')
    UNION ALL
    SELECT 'employee', (SELECT count(*) FROM employee), count(DISTINCT emp_id)
    FROM valid ANTI JOIN employee USING (emp_id)
    UNION ALL
    SELECT 'employee_job_history', (SELECT count(*) FROM employee_job_history), count(*)
    FROM (SELECT emp_id, trim(job_title, ' '), start_dt FROM valid
          EXCEPT
          SELECT emp_id, title_nm, start_dt
          FROM employee_job_history JOIN job_title USING (title_id))
)
SELECT *, rows_before + rows_added AS rows_after FROM counts
