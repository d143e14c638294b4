WITH staged AS (
    SELECT emp_id, start_dt, trim(job_title, ' ') AS title_nm,
           emp_id || emp_nm || email || hire_dt || job_title || salary || department_nm || start_dt
               || location || city || state IS NOT NULL AND abs(salary::BIGINT) < 100000000 AS valid
    FROM hr_staging
), matched AS (
    SELECT 'employee' AS table_name, emp_id, NULL::BIGINT AS history_id, valid
    FROM employee LEFT JOIN staged USING (emp_id)
    UNION ALL
    SELECT 'employee_job_history', emp_id, history_id, valid
    FROM employee_job_history LEFT JOIN job_title USING (title_id)
    LEFT JOIN staged USING (emp_id, start_dt, title_nm)
)
SELECT table_name, emp_id, history_id, if(count(valid) > 0, 'invalid_row', 'not_staged') AS cause
FROM matched
GROUP BY ALL
HAVING bool_or(valid) IS NOT TRUE
