SELECT row_number() OVER (ORDER BY dept_nm) AS dept_id, dept_nm
FROM (SELECT DISTINCT trim(department_nm, ' ') AS dept_nm FROM hr_staging)
WHERE dept_nm IS NOT NULL
