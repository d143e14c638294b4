SELECT *, concat_ws(',',
    if(emp_id IS NULL OR emp_nm IS NULL OR email IS NULL OR hire_dt IS NULL OR job_title IS NULL
       OR salary IS NULL OR department_nm IS NULL OR start_dt IS NULL OR location IS NULL,
       'missing_value', NULL),
    if(abs(salary::BIGINT) >= 100000000, 'salary_overflow', NULL),
    if(trim(department_nm, ' ') NOT IN (SELECT dept_nm FROM department)
       AND department_nm IS NOT NULL, 'unknown_department', NULL),
    if(trim(job_title, ' ') NOT IN (SELECT title_nm FROM job_title)
       AND job_title IS NOT NULL, 'unknown_title', NULL),
    if(trim(location, ' ') NOT IN (SELECT location_nm FROM office_location)
       AND location IS NOT NULL, 'unknown_location', NULL)) AS reasons
FROM hr_staging
WHERE reasons <> ''
