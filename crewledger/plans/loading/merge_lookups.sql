WITH offered (table_name, lookup_name) AS (
    SELECT 'department', trim(department_nm, ' ') FROM hr_staging
    UNION ALL SELECT 'job_title', trim(job_title, ' ') FROM hr_staging
    UNION ALL SELECT 'education_level', trim(education_lvl, ' ') FROM hr_staging
    UNION ALL SELECT 'office_location', trim(location, ' ') FROM hr_staging
              WHERE city IS NOT NULL AND state IS NOT NULL
), stored (table_name, lookup_name, lookup_id) AS (
    SELECT 'department', dept_nm, dept_id FROM department
    UNION ALL SELECT 'job_title', title_nm, title_id FROM job_title
    UNION ALL SELECT 'education_level', edu_level, edu_id FROM education_level
    UNION ALL SELECT 'office_location', location_nm, location_id FROM office_location
), added AS (
    SELECT *, if(table_name = 'education_level', list_position(
           ['No College', 'Some College', 'Associates Degree', 'Bachelors Degree',
            'Masters Degree', 'Masters of Business Administration', 'Doctorate'],
           lookup_name), NULL) AS attainment
    FROM (SELECT * FROM offered EXCEPT SELECT table_name, lookup_name FROM stored)
    WHERE lookup_name IS NOT NULL
)
SELECT table_name, lookup_name, false AS is_new, lookup_id FROM stored
UNION ALL
SELECT table_name, lookup_name, true,
       (SELECT coalesce(max(lookup_id), 0) FROM stored s WHERE s.table_name = a.table_name)
       + row_number() OVER (PARTITION BY table_name ORDER BY attainment, lookup_name)
FROM added a
