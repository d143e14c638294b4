SELECT history_id, emp_id, title_id, salary, count(*) OVER title AS peers,
       median(salary::DOUBLE) OVER title AS title_median,
       salary / nullif(title_median, 0) AS median_ratio,
       percent_rank() OVER (title ORDER BY salary) AS share_below
FROM employee_job_history
WHERE end_dt IS NULL
WINDOW title AS (PARTITION BY title_id)
