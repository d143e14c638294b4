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
SELECT nullif(COLUMNS(*)::VARCHAR, '') AS '\0' FROM (
    SELECT emp_id, emp_nm, email, hire_dt, title_nm AS job_title,
           if(salary % 1 = 0, salary::BIGINT::VARCHAR, salary::VARCHAR) AS salary,
           dept_nm AS department_nm, manager_nm AS manager, start_dt, end_dt,
           location_nm AS location, address, city, state, edu_level AS education_lvl
    FROM placed
)
