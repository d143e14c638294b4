SELECT dept_nm AS department, employee_count
FROM department
JOIN (SELECT dept_id, count(*) AS employee_count FROM employee GROUP BY dept_id) USING (dept_id)
