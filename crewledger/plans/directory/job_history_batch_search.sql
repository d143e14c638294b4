WITH named AS (
    SELECT history_id, emp_nm AS employee_name, title_nm AS job_title, dept_nm AS department,
           manager_nm AS manager_name, start_dt AS start_date, end_dt AS end_date,
           if(end_dt IS NULL, 'Current', 'Past') AS position_status
    FROM employee_job_history
    JOIN job_title USING (title_id)
    JOIN employee USING (emp_id)
    JOIN department USING (dept_id)
), patterns AS (
    SELECT DISTINCT name_pattern AS pattern FROM access_request WHERE name_pattern IS NOT NULL
), matches AS (
    SELECT pattern, emp_nm AS employee_name
    FROM patterns, (SELECT DISTINCT emp_nm FROM employee)
    WHERE lower(emp_nm)
          LIKE if(regexp_full_match(pattern, '(?s)([^\\]|\\.)*'), lower(pattern), NULL) ESCAPE '\'
)
SELECT pattern, named.* FROM matches JOIN named USING (employee_name)
