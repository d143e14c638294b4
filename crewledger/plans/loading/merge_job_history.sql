WITH periods AS (
    SELECT emp_id, title_id, TRY_CAST(salary AS DECIMAL(10, 2)) AS salary, start_dt,
           if(year(end_dt) < 2100, end_dt, NULL) AS end_dt
    FROM hr_staging s, job_title
    WHERE title_nm = trim(s.job_title, ' ') AND emp_id IN (SELECT emp_id FROM employee)
), staged AS (
    SELECT * FROM periods
    WHERE COLUMNS(* EXCLUDE (end_dt)) IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY emp_id, title_id, start_dt ORDER BY salary DESC, end_dt) = 1
)
SELECT history_id, emp_id, title_id, coalesce(s.salary, h.salary) AS salary, start_dt,
       if(s.salary IS NULL, h.end_dt, s.end_dt) AS end_dt,
       if(s.salary <> h.salary OR s.salary IS NOT NULL AND s.end_dt IS DISTINCT FROM h.end_dt,
          'updated', 'unchanged') AS outcome
FROM employee_job_history h LEFT JOIN staged s USING (emp_id, title_id, start_dt)
UNION ALL
SELECT (SELECT coalesce(max(history_id), 0) FROM employee_job_history)
       + row_number() OVER (ORDER BY emp_id, start_dt, title_id), *, 'inserted'
FROM staged ANTI JOIN employee_job_history USING (emp_id, title_id, start_dt)
