WITH steps AS (
    SELECT emp_id, lag(title_id) OVER career AS from_title_id, title_id AS to_title_id,
           salary - lag(salary) OVER career AS change
    FROM employee_job_history
    WINDOW career AS (PARTITION BY emp_id ORDER BY start_dt, history_id)
)
SELECT from_title_id, to_title_id, a.title_nm AS from_title, b.title_nm AS to_title,
       count(*) AS moves, count(DISTINCT emp_id) AS employees,
       sum(change)::DECIMAL(20, 2) AS salary_change_total
FROM steps
LEFT JOIN job_title a ON a.title_id = from_title_id
LEFT JOIN job_title b ON b.title_id = to_title_id
WHERE from_title_id <> to_title_id
GROUP BY ALL
