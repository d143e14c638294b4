WITH months AS (
    SELECT last_day(unnest(generate_series(
        date_trunc('month', min(start_dt)), max(start_dt), INTERVAL 1 MONTH))) AS month_end
    FROM employee_job_history
), counted AS (
    SELECT dept_id, month_end, count(DISTINCT emp_id) AS employees
    FROM employee_job_history
    JOIN employee USING (emp_id)
    JOIN months ON month_end BETWEEN start_dt AND coalesce(end_dt, 'infinity')
    GROUP BY ALL
)
SELECT dept_nm AS department, month_end, coalesce(employees, 0) AS headcount,
       headcount - lag(headcount) OVER (PARTITION BY dept_id ORDER BY month_end) AS net_change
FROM (SELECT * FROM department, months) LEFT JOIN counted USING (dept_id, month_end)
