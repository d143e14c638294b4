SELECT emp_id, start_dt, department_nm, dept_id, s.job_title, title_id, location, location_id,
       education_lvl, edu_id
FROM hr_staging s
LEFT JOIN department ON dept_nm = trim(department_nm, ' ')
LEFT JOIN job_title ON title_nm = trim(s.job_title, ' ')
LEFT JOIN office_location ON location_nm = trim(location, ' ')
LEFT JOIN education_level ON edu_level = trim(education_lvl, ' ')
