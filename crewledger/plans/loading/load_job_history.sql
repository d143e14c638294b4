WITH periods AS (
    SELECT emp_id, title_id, TRY_CAST(salary AS DECIMAL(10, 2)) AS salary, start_dt,
           if(year(end_dt) < 2100, end_dt, NULL) AS end_dt
    FROM hr_staging s, job_title
    WHERE title_nm = trim(s.job_title, ' ')
)
SELECT row_number() OVER (ORDER BY emp_id, start_dt, title_id, salary, end_dt) AS history_id, *
FROM periods
WHERE COLUMNS(* EXCLUDE (end_dt)) IS NOT NULL
