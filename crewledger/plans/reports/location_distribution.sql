SELECT location_nm, o.city, o.state, count(*) AS positions,
       count(*) - count(end_dt) AS current_positions
FROM employee_job_history JOIN employee USING (emp_id) JOIN office_location o USING (location_id)
GROUP BY location_id, location_nm, o.city, o.state
