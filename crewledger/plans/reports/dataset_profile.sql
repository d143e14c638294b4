WITH pay AS (
    SELECT min(salary) AS min_salary, max(salary) AS max_salary, count(*) AS n,
           (sum(salary) * 100)::HUGEINT AS cents
    FROM employee_job_history
    WHERE end_dt IS NULL
)
SELECT (SELECT count(*) FROM employee) AS employees,
       (SELECT count(*) FROM employee_job_history) AS total_rows,
       (SELECT count(end_dt) FROM employee_job_history) AS historical_rows,
       (SELECT count(*) FROM department) AS departments,
       (SELECT count(*) FROM job_title) AS job_titles,
       (SELECT count(*) FROM office_location) AS locations,
       (SELECT count(*) FROM education_level) AS education_levels,
       (SELECT min(hire_dt) FROM employee) AS first_hire_dt,
       (SELECT max(hire_dt) FROM employee) AS last_hire_dt,
       min_salary, max_salary,
       (sign(cents) * ((abs(cents) + 50 * n) // (100 * n)))::BIGINT AS avg_salary
FROM pay
