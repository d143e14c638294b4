WITH winners AS (
    SELECT emp_id, title_id, salary, effective_dt AS start_dt
    FROM hr_change c SEMI JOIN employee USING (emp_id) SEMI JOIN job_title USING (title_id)
    WHERE action = 'NEW_POSITION' AND salary IS NOT NULL AND effective_dt IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM employee_job_history h
                      WHERE h.emp_id = c.emp_id AND h.start_dt >= c.effective_dt)
    QUALIFY row_number() OVER (PARTITION BY emp_id, effective_dt ORDER BY change_id DESC) = 1
)
SELECT h.* REPLACE (coalesce(h.end_dt, first_start) AS end_dt),
       if(h.end_dt IS NULL AND first_start IS NOT NULL, 'closed', 'unchanged') AS outcome
FROM employee_job_history h
LEFT JOIN (SELECT emp_id, min(start_dt) AS first_start FROM winners GROUP BY emp_id) USING (emp_id)
UNION ALL
SELECT (SELECT coalesce(max(history_id), 0) FROM employee_job_history)
       + row_number() OVER (ORDER BY emp_id, start_dt),
       *, lead(start_dt) OVER (PARTITION BY emp_id ORDER BY start_dt), 'added'
FROM winners
