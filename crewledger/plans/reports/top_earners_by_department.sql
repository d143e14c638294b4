SELECT history_id, dept_nm AS department,
       (rank() OVER (PARTITION BY dept_id ORDER BY salary DESC))::INTEGER AS salary_rank,
       emp_id, emp_nm, title_nm AS job_title, salary
FROM employee_job_history
JOIN job_title USING (title_id)
JOIN employee USING (emp_id)
JOIN department USING (dept_id)
WHERE end_dt IS NULL
QUALIFY salary_rank <= 10
