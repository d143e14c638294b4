SELECT emp_id, trim(emp_nm, ' ') AS emp_nm, trim(email, ' ') AS email, hire_dt,
       trim(job_title, ' ') AS job_title, TRY_CAST(salary AS DECIMAL(10, 2)) AS salary,
       trim(department_nm, ' ') AS department_nm, nullif(trim(manager, ' '), '#N/A') AS manager,
       start_dt, if(year(s.end_dt) < 2100, s.end_dt, NULL) AS end_dt,
       trim(location, ' ') AS location, trim(address, ' ') AS address,
       if(trim(city, ' ') = 'Minnapolis', 'Minneapolis', trim(city, ' ')) AS city, state,
       trim(education_lvl, ' ') AS education_lvl,
       if(year(s.end_dt) < 2100, 'Past', 'Current') AS position_status
FROM hr_staging s
