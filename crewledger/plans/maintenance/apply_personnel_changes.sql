WITH changes AS (
    SELECT DISTINCT * FROM hr_change SEMI JOIN employee USING (emp_id)
), moves AS (
    SELECT emp_id, arg_max(dept_id, change_id) AS new_dept,
           arg_max(location_id, change_id) AS new_office,
           arg_max(manager_nm, change_id) AS new_manager
    FROM changes
    WHERE action = 'TRANSFER' AND (dept_id IS NULL OR dept_id IN (SELECT dept_id FROM department))
      AND (location_id IS NULL OR location_id IN (SELECT location_id FROM office_location))
    GROUP BY emp_id
), offered AS (
    FROM changes SEMI JOIN job_title USING (title_id)
    WHERE action = 'NEW_POSITION' AND salary IS NOT NULL AND effective_dt IS NOT NULL
), started AS (
    FROM offered p
    WHERE NOT EXISTS (FROM employee_job_history h
                      WHERE h.emp_id = p.emp_id AND h.start_dt >= p.effective_dt)
      AND NOT EXISTS (FROM offered o WHERE o.emp_id = p.emp_id AND o.change_id < p.change_id
                                       AND o.effective_dt >= p.effective_dt)
), events AS (
    FROM started UNION ALL FROM changes WHERE action = 'END_EMPLOYMENT' AND effective_dt IS NOT NULL
), periods AS (
    SELECT emp_id, title_id, salary, start_dt,
           coalesce(end_dt, (SELECT arg_min(effective_dt, change_id) FROM events e
                             WHERE e.emp_id = h.emp_id)) AS end_dt
    FROM employee_job_history h
    UNION ALL
    SELECT emp_id, title_id, salary, effective_dt,
           (SELECT arg_min(effective_dt, change_id) FROM events e
            WHERE e.emp_id = s.emp_id AND e.change_id > s.change_id)
    FROM started s
)
SELECT emp_id, dept_nm AS department, location_nm AS location,
       coalesce(new_manager, manager_nm) AS manager_nm, title_nm AS job_title, salary, start_dt,
       end_dt, bool_or(end_dt IS NULL) OVER (PARTITION BY emp_id) AS in_directory
FROM periods
JOIN job_title USING (title_id)
JOIN employee e USING (emp_id)
LEFT JOIN moves USING (emp_id)
JOIN department d ON d.dept_id = coalesce(new_dept, e.dept_id)
JOIN office_location o ON o.location_id = coalesce(new_office, e.location_id)
