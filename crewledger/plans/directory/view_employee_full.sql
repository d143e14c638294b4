WITH placed AS (
    SELECT *
    FROM employee_job_history
    JOIN job_title USING (title_id)
    JOIN employee USING (emp_id)
    JOIN department USING (dept_id)
    JOIN office_location AS o (location_id, location_nm, office_city, office_state)
        USING (location_id)
    LEFT JOIN education_level USING (edu_id)
)
SELECT emp_id, emp_nm, email, hire_dt, title_nm AS job_title, dept_nm AS department, manager_nm,
       location_nm AS location, salary, start_dt, end_dt, edu_level AS education_level
FROM placed
WHERE end_dt IS NULL
