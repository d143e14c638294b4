SELECT history_id, emp_id, start_dt, salary, row_number() OVER career AS position_no,
       lag(salary) OVER career AS previous_salary,
       (start_dt - lag(start_dt) OVER career)::INTEGER AS days_since_previous,
       salary - previous_salary AS salary_change,
       100 * salary_change::DOUBLE / nullif(previous_salary, 0) AS change_pct
FROM employee_job_history
WINDOW career AS (PARTITION BY emp_id ORDER BY start_dt, history_id)
