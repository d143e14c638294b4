SELECT emp_id, emp_nm AS employee_name, title_nm AS job_title, dept_nm AS department
FROM employee_job_history
JOIN job_title USING (title_id)
JOIN employee USING (emp_id)
JOIN department USING (dept_id)
WHERE end_dt IS NULL
