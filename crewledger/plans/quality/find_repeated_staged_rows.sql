SELECT emp_id, trim(s.job_title, ' ') AS job_title, start_dt, count(*) AS row_count,
       count(DISTINCT s) AS versions, if(count(DISTINCT s) = 1, 'copy', 'conflict') AS kind,
       min(salary) AS min_salary, max(salary) AS max_salary
FROM hr_staging s
WHERE emp_id IS NOT NULL AND s.job_title IS NOT NULL AND start_dt IS NOT NULL
GROUP BY 1, 2, 3
HAVING count(*) > 1
