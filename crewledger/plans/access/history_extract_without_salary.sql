SELECT * EXCLUDE (salary) FROM employee_job_history
