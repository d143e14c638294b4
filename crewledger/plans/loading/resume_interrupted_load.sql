WITH valid AS (
    SELECT * FROM hr_staging
    WHERE COLUMNS(* EXCLUDE (manager, end_dt, address, education_lvl)) IS NOT NULL
      AND salary BETWEEN -99999999 AND 99999999
)
SELECT emp_id, max(hire_dt) AS hire_dt, count(*) AS positions,
       count(*) FILTER (end_dt IS NULL OR year(end_dt) >= 2100) AS current_positions,
       count(DISTINCT trim(job_title, ' ')) AS titles, sum(salary)::DECIMAL(20, 2) AS salary_total
FROM valid
GROUP BY emp_id
