WITH valid AS (
    SELECT * FROM hr_staging
    WHERE COLUMNS(* EXCLUDE (manager, end_dt, address, education_lvl)) IS NOT NULL
      AND salary BETWEEN -99999999 AND 99999999
)
SELECT 'department' AS table_name, count(DISTINCT trim(department_nm, ' ')) AS row_count FROM valid
UNION ALL SELECT 'job_title', count(DISTINCT trim(job_title, ' ')) FROM valid
UNION ALL SELECT 'office_location', count(DISTINCT trim(location, ' ')) FROM valid
UNION ALL SELECT 'education_level', count(DISTINCT trim(education_lvl, ' ')) FROM valid
UNION ALL SELECT 'employee', count(DISTINCT emp_id) FROM valid
UNION ALL SELECT 'employee_job_history', count(*) FROM valid
UNION ALL SELECT 'quarantine', count(*) - (SELECT count(*) FROM valid) FROM hr_staging
