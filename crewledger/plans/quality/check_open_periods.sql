SELECT emp_id, if(count(history_id) = 0, 'no_history', 'several_open') AS issue,
       count(history_id) AS periods, count(history_id) - count(end_dt) AS open_periods,
       last(history_id ORDER BY start_dt, history_id) FILTER (end_dt IS NULL) AS latest_open_id
FROM employee LEFT JOIN employee_job_history USING (emp_id)
GROUP BY emp_id
HAVING periods = 0 OR open_periods > 1
