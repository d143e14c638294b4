SELECT emp_id, emp_nm, email, hire_dt, title_nm AS job_title, salary, dept_nm AS department_nm,
       manager_nm AS manager, start_dt, end_dt, location_nm AS location, address, employee.city,
       employee.state, edu_level AS education_lvl
FROM employee_job_history
JOIN job_title USING (title_id)
JOIN employee USING (emp_id)
JOIN department USING (dept_id)
JOIN office_location USING (location_id)
LEFT JOIN education_level USING (edu_id)
