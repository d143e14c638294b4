SELECT title_nm AS job_title, count(*) AS positions, count(*) - count(end_dt) AS current_positions
FROM employee_job_history JOIN employee USING (emp_id) JOIN job_title USING (title_id)
GROUP BY title_id, title_nm
