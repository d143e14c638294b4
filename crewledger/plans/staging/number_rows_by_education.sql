WITH ranked AS (
    SELECT coalesce(list_position(
           ['No College', 'Some College', 'Associates Degree', 'Bachelors Degree',
            'Masters Degree', 'Masters of Business Administration', 'Doctorate'],
           education_lvl), 8) AS edu_rank, education_lvl, emp_id, start_dt
    FROM hr_staging
)
SELECT row_number() OVER (ORDER BY edu_rank, education_lvl, emp_id, start_dt) AS row_no, *
FROM ranked
