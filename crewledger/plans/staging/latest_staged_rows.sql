SELECT * FROM hr_staging s
WHERE emp_id IS NOT NULL AND emp_nm IS NOT NULL AND email IS NOT NULL AND hire_dt IS NOT NULL
  AND trim(department_nm, ' ') IN (SELECT dept_nm FROM department)
  AND trim(location, ' ') IN (SELECT location_nm FROM office_location)
QUALIFY row_number() OVER (
        PARTITION BY s.emp_id
        ORDER BY s.hire_dt DESC, s.start_dt DESC, s.emp_nm, s.email, s.job_title, s.salary,
                 s.department_nm, s.manager, s.end_dt, s.location, s.address, s.city, s.state,
                 s.education_lvl) = 1
