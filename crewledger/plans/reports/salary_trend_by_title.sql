WITH points AS (
    SELECT title_id, title_nm, (start_dt - DATE '2020-01-01') / 365.25 AS x, salary::DOUBLE AS y
    FROM employee_job_history JOIN job_title USING (title_id)
)
SELECT title_nm AS job_title, count(*) AS positions,
       if(count(DISTINCT x) > 1, regr_slope(y, x), NULL) AS yearly_change,
       if(count(DISTINCT x) > 1, regr_intercept(y, x), NULL) AS salary_at_2020,
       if(count(DISTINCT x) > 1 AND count(DISTINCT y) > 1, regr_r2(y, x), NULL) AS r_squared
FROM points
GROUP BY title_id, title_nm
