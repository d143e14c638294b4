WITH events (dept_id, calendar_year, step) AS (
    SELECT dept_id, year(hire_dt)::INTEGER, 1 FROM employee
    UNION ALL
    SELECT dept_id, year(max(end_dt))::INTEGER, -1
    FROM employee JOIN employee_job_history USING (emp_id)
    GROUP BY emp_id, dept_id
    HAVING count(end_dt) = count(*)
)
SELECT dept_nm AS department, calendar_year, count(*) FILTER (step = 1) AS hires,
       count(*) FILTER (step = -1) AS leavers,
       (sum(sum(step)) OVER (PARTITION BY dept_id ORDER BY calendar_year))::BIGINT AS net_to_date
FROM events JOIN department USING (dept_id)
GROUP BY dept_id, dept_nm, calendar_year
