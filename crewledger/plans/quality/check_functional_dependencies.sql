WITH pairs (determinant, dependent, determinant_value, found) AS (
    SELECT 'location', 'city', trim(location, ' '), trim(city, ' ') FROM hr_staging
    UNION ALL SELECT 'location', 'state', trim(location, ' '), state FROM hr_staging
    UNION ALL SELECT 'emp_id', 'emp_nm', emp_id, trim(emp_nm, ' ') FROM hr_staging
    UNION ALL SELECT 'emp_id', 'email', emp_id, trim(email, ' ') FROM hr_staging
    UNION ALL SELECT 'emp_id', 'education_lvl', emp_id, trim(education_lvl, ' ') FROM hr_staging
), counted AS (
    SELECT *, count(*) AS n FROM pairs WHERE COLUMNS(*) IS NOT NULL GROUP BY ALL
)
SELECT determinant, dependent, determinant_value, count(*) AS distinct_values,
       first(found ORDER BY n DESC, found) AS usual_value,
       (sum(n) - max(n))::BIGINT AS deviating_rows
FROM counted
GROUP BY ALL
HAVING count(*) > 1
