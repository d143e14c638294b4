WITH parents (column_name, missing_value) AS (
    SELECT 'emp_id', emp_id FROM employee
    UNION ALL SELECT 'dept_id', dept_id::VARCHAR FROM department
    UNION ALL SELECT 'location_id', location_id::VARCHAR FROM office_location
    UNION ALL SELECT 'edu_id', edu_id::VARCHAR FROM education_level
    UNION ALL SELECT 'title_id', title_id::VARCHAR FROM job_title
), children (table_name, column_name, row_key, missing_value) AS (
    SELECT 'employee', unnest(['dept_id', 'location_id', 'edu_id']), emp_id,
           unnest([dept_id, location_id, edu_id])::VARCHAR
    FROM employee
    UNION
    SELECT 'employee_job_history', unnest(['emp_id', 'title_id']), history_id::VARCHAR,
           unnest([emp_id, title_id::VARCHAR])
    FROM employee_job_history
    UNION
    SELECT 'hr_change', unnest(['emp_id', 'title_id', 'dept_id', 'location_id']),
           change_id::VARCHAR, unnest([emp_id] || [title_id, dept_id, location_id]::VARCHAR[])
    FROM hr_change
)
SELECT * FROM children ANTI JOIN parents USING (column_name, missing_value)
WHERE missing_value IS NOT NULL
