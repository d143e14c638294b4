SELECT manager_nm, count(*) AS direct_reports,
       count(*) FILTER (emp_id IN (SELECT emp_id FROM employee_job_history WHERE end_dt IS NULL))
           AS current_reports,
       count(DISTINCT dept_id) AS departments,
       (SELECT count(*) FROM employee m WHERE m.emp_nm = e.manager_nm) AS matching_employees
FROM employee e
WHERE manager_nm IS NOT NULL
GROUP BY manager_nm
