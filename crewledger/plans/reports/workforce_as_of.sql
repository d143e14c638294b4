SELECT emp_id, emp_nm, history_id, title_nm AS job_title, salary, start_dt, end_dt,
       count(*) OVER (PARTITION BY emp_id) AS covering_periods
FROM employee_job_history JOIN employee USING (emp_id) LEFT JOIN job_title USING (title_id)
WHERE DATE '2020-06-30' BETWEEN start_dt AND coalesce(end_dt, 'infinity')
QUALIFY row_number() OVER (PARTITION BY emp_id ORDER BY start_dt DESC, history_id DESC) = 1
