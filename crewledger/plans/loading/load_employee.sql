WITH newest AS (
    SELECT s.*, d.dept_id, o.location_id
    FROM hr_staging s, department d, office_location o
    WHERE d.dept_nm = trim(s.department_nm, ' ') AND o.location_nm = trim(s.location, ' ')
      AND s.emp_id IS NOT NULL AND s.emp_nm IS NOT NULL
      AND s.email IS NOT NULL AND s.hire_dt IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY s.emp_id
        ORDER BY s.hire_dt DESC, s.start_dt DESC, s.emp_nm, s.email, s.job_title, s.salary,
                 s.department_nm, s.manager, s.end_dt, s.location, s.address, s.city, s.state,
                 s.education_lvl) = 1
), staged AS (
    SELECT emp_id, trim(emp_nm, ' ') AS emp_nm, trim(email, ' ') AS email, hire_dt, dept_id,
           nullif(trim(manager, ' '), '#N/A') AS manager_nm, location_id,
           trim(address, ' ') AS address,
           if(trim(city, ' ') = 'Minnapolis', 'Minneapolis', trim(city, ' ')) AS city, state,
           (SELECT edu_id FROM education_level WHERE edu_level = trim(education_lvl, ' ')) AS edu_id
    FROM newest
)
SELECT * FROM staged
