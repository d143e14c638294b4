WITH named AS (
    SELECT history_id, emp_nm AS employee_name, title_nm AS job_title, dept_nm AS department,
           manager_nm AS manager_name, start_dt AS start_date, end_dt AS end_date,
           if(end_dt IS NULL, 'Current', 'Past') AS position_status
    FROM employee_job_history
    JOIN job_title USING (title_id)
    JOIN employee USING (emp_id)
    JOIN department USING (dept_id)
)
SELECT employee_name, job_title, department, manager_name AS manager_nm, start_date AS start_dt,
       end_date AS end_dt, position_status
FROM named
WHERE employee_name = 'Orvella Quindemar'
