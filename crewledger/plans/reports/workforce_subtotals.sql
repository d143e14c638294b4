SELECT grouping(dept_nm, location_nm, edu_level)::INTEGER AS rolled_up, dept_nm AS department,
       location_nm AS location, edu_level AS education_level, count(*) AS positions,
       count(DISTINCT emp_id) AS employees, sum(salary)::DECIMAL(20, 2) AS salary_total
FROM employee_job_history
JOIN employee USING (emp_id)
JOIN department USING (dept_id)
JOIN office_location USING (location_id)
LEFT JOIN education_level USING (edu_id)
WHERE end_dt IS NULL
GROUP BY CUBE (dept_nm, location_nm, edu_level)
HAVING count(*) > 0
