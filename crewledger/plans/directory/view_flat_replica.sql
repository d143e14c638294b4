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
SELECT * FROM (
    SELECT emp_id, emp_nm, email, hire_dt, title_nm, salary, dept_nm, manager_nm, start_dt, end_dt,
           location_nm, address, city, state, edu_level
    FROM placed
) AS sheet (EMP_ID, EMP_NM, EMAIL, HIRE_DT, JOB_TITLE, SALARY, DEPARTMENT, MANAGER, START_DT,
            END_DT, "LOCATION", ADDRESS, CITY, STATE, "EDUCATION LEVEL")
