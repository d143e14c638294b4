WITH held (table_name, key_value) AS (
    SELECT 'employee', emp_id FROM employee
    UNION ALL SELECT 'employee_job_history', history_id::VARCHAR FROM employee_job_history
    UNION ALL SELECT 'hr_staging', emp_id FROM hr_staging
    UNION ALL SELECT 'hr_change', change_id::VARCHAR FROM hr_change
    UNION ALL SELECT 'access_request', request_id::VARCHAR FROM access_request
)
SELECT *, count(*) AS row_count, if(key_value IS NULL, 'null_key', 'repeated_key') AS violation
FROM held
GROUP BY table_name, key_value
HAVING key_value IS NULL OR count(*) > 1
