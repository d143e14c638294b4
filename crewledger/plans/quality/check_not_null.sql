WITH required (target_table, column_name) AS (
    SELECT 'employee', unnest(['emp_id', 'emp_nm', 'email', 'hire_dt'])
    UNION ALL SELECT 'employee_job_history', unnest(['salary', 'start_dt'])
    UNION ALL SELECT 'department', 'department_nm'
    UNION ALL SELECT 'job_title', 'job_title'
    UNION ALL SELECT 'office_location', unnest(['location', 'city', 'state'])
), filled AS (
    UNPIVOT (SELECT count(COLUMNS(*)) AS '\0' FROM hr_staging)
    ON COLUMNS(*) INTO NAME column_name VALUE filled_rows
)
SELECT column_name, target_table, total_rows - filled_rows AS null_rows, total_rows,
       total_rows = filled_rows AS passed
FROM required JOIN filled USING (column_name), (SELECT count(*) AS total_rows FROM hr_staging)
