WITH in_force AS (
    SELECT * FROM grant_log g
    WHERE g.action = 'GRANT' AND g.table_name IS NOT NULL AND NOT EXISTS (
        SELECT 1 FROM grant_log r
        WHERE r.action = 'REVOKE' AND r.seq > g.seq AND r.grantee = g.grantee
          AND r.table_name = g.table_name AND r.privilege_type = g.privilege_type
          AND (r.column_name IS NULL OR r.column_name = g.column_name))
), covered AS (
    SELECT DISTINCT g.grantee, g.table_name, c.column_name, g.privilege_type
    FROM in_force g JOIN catalog_column c
      ON c.table_name = g.table_name AND c.column_name = coalesce(g.column_name, c.column_name)
), placed AS (
    SELECT end_dt
    FROM employee_job_history
    JOIN job_title USING (title_id)
    JOIN employee USING (emp_id)
    JOIN department USING (dept_id)
    JOIN office_location USING (location_id)
), objects (table_name, row_count, real_columns) AS (
    SELECT 'department', count(*), ['dept_id', 'dept_nm'] FROM department
    UNION ALL SELECT 'job_title', count(*), ['title_id', 'title_nm'] FROM job_title
    UNION ALL SELECT 'education_level', count(*), ['edu_id', 'edu_level'] FROM education_level
    UNION ALL SELECT 'office_location', count(*), ['location_id', 'location_nm', 'city', 'state']
    FROM office_location
    UNION ALL SELECT 'employee', count(*),
        ['emp_id', 'emp_nm', 'email', 'hire_dt', 'dept_id', 'manager_nm', 'location_id', 'address',
         'city', 'state', 'edu_id']
    FROM employee
    UNION ALL SELECT 'employee_job_history', count(*),
        ['history_id', 'emp_id', 'title_id', 'salary', 'start_dt', 'end_dt']
    FROM employee_job_history
    UNION ALL SELECT 'vw_employee_public', count(*) - count(end_dt),
        ['emp_id', 'emp_nm', 'email', 'hire_dt', 'job_title', 'department', 'manager_nm',
         'location', 'office_city', 'office_state', 'education_level']
    FROM placed
    UNION ALL SELECT 'vw_employee_full', count(*) - count(end_dt),
        ['emp_id', 'emp_nm', 'email', 'hire_dt', 'job_title', 'department', 'manager_nm',
         'location', 'salary', 'start_dt', 'end_dt', 'education_level']
    FROM placed
    UNION ALL SELECT 'vw_excel_replica', count(*),
        ['EMP_ID', 'EMP_NM', 'EMAIL', 'HIRE_DT', 'JOB_TITLE', 'SALARY', 'DEPARTMENT', 'MANAGER',
         'START_DT', 'END_DT', 'LOCATION', 'ADDRESS', 'CITY', 'STATE', 'EDUCATION LEVEL']
    FROM placed
)
SELECT grantee, table_name,
       string_agg(column_name, ',' ORDER BY ordinal_position, column_name) AS column_list, row_count
FROM covered JOIN catalog_column USING (table_name, column_name) JOIN objects USING (table_name)
WHERE grantee IN ('NoMgr', 'general_emp', 'hr_staff', 'mgmt_staff') AND privilege_type = 'SELECT'
  AND list_contains(real_columns, column_name)
GROUP BY ALL
