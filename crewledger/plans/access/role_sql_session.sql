WITH searched AS (
    FROM employee_job_history JOIN job_title USING (title_id) JOIN employee USING (emp_id)
    JOIN department USING (dept_id)
), placed AS (
    FROM searched SEMI JOIN office_location USING (location_id)
), probes (probe, row_count) AS (
    SELECT 'department', count(*) FROM department
    UNION ALL SELECT 'job_title', count(*) FROM job_title
    UNION ALL SELECT 'location', count(*) FROM office_location
    UNION ALL SELECT 'education_level', count(*) FROM education_level
    UNION ALL SELECT 'employee', count(*) FROM employee
    UNION ALL SELECT unnest(['employee_job_history', 'salary', 'no_salary']), count(*)
              FROM employee_job_history
    UNION ALL SELECT 'vw_excel_replica', count(*) FROM placed
    UNION ALL SELECT unnest(['vw_employee_public', 'vw_employee_full']), count(*)
              FROM placed WHERE end_dt IS NULL
    UNION ALL SELECT 'history_function', count(*)
              FROM searched WHERE contains(lower(emp_nm), 'quindemar')
), needs (probe, table_name, column_name) AS (
    SELECT if(table_name = 'office_location', 'location', table_name), table_name, column_name
    FROM catalog_column
    UNION ALL SELECT 'salary', 'employee_job_history', 'salary'
    UNION ALL SELECT 'no_salary', 'employee_job_history',
                     unnest(['history_id', 'emp_id', 'title_id', 'start_dt', 'end_dt'])
    UNION ALL SELECT 'history_function', table_name, unnest(columns) FROM (
        VALUES ('job_title', ['title_id', 'title_nm']), ('department', ['dept_id', 'dept_nm']),
               ('employee', ['emp_id', 'emp_nm', 'manager_nm', 'dept_id']),
               ('employee_job_history', ['emp_id', 'title_id', 'start_dt', 'end_dt'])
    ) AS searched_columns (table_name, columns)
), reads AS (
    FROM grant_log WHERE privilege_type = 'SELECT'
), in_force AS (
    FROM reads g
    WHERE action = 'GRANT' AND NOT EXISTS (
        FROM reads r
        WHERE r.action = 'REVOKE' AND r.seq > g.seq AND r.grantee = g.grantee
          AND r.table_name = g.table_name
          AND (r.column_name IS NULL OR r.column_name = g.column_name))
), judged AS (
    SELECT grantee, probe, row_count, bool_and(EXISTS (
        FROM in_force g
        WHERE g.grantee = roles.grantee AND g.table_name = needs.table_name
          AND (g.column_name IS NULL OR g.column_name = needs.column_name))) AS allowed
    FROM unnest(['NoMgr', 'general_emp', 'hr_staff', 'mgmt_staff']) AS roles (grantee),
         probes LEFT JOIN needs USING (probe)
    GROUP BY grantee, probe, row_count
)
SELECT grantee, probe, allowed, if(allowed, row_count, NULL) AS row_count FROM judged
