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
SELECT 'hr_staging' AS check_name, count(*) AS row_count FROM hr_staging
UNION ALL SELECT 'department', count(*) FROM department
UNION ALL SELECT 'job_title', count(*) FROM job_title
UNION ALL SELECT 'office_location', count(*) FROM office_location
UNION ALL SELECT 'education_level', count(*) FROM education_level
UNION ALL SELECT 'employee', count(*) FROM employee
UNION ALL SELECT 'employee_job_history', count(*) FROM employee_job_history
UNION ALL SELECT 'current_positions', count(*) - count(end_dt) FROM employee_job_history
UNION ALL SELECT 'past_positions', count(end_dt) FROM employee_job_history
UNION ALL SELECT 'vw_excel_replica', count(*) FROM placed
UNION ALL SELECT 'vw_employee_public', count(*) - count(end_dt) FROM placed
UNION ALL SELECT 'vw_employee_full', count(*) - count(end_dt) FROM placed
