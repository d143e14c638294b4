WITH spread AS (
    SELECT dept_id, dept_nm, salary, start_dt, least(end_dt, DATE '2025-01-01') AS stop_dt,
           unnest(range(year(start_dt), 2025))::INTEGER AS calendar_year
    FROM employee_job_history JOIN employee USING (emp_id) JOIN department USING (dept_id)
), held AS (
    SELECT *, least(stop_dt, make_date(calendar_year + 1, 1, 1))
              - greatest(start_dt, make_date(calendar_year, 1, 1)) AS days
    FROM spread
)
SELECT dept_nm AS department, calendar_year, count(*) AS positions,
       sum(days)::BIGINT AS position_days,
       sum(salary::DOUBLE * days / dayofyear(make_date(calendar_year, 12, 31))) AS salary_cost
FROM held
WHERE days > 0
GROUP BY dept_id, dept_nm, calendar_year
