SELECT row_number() OVER (ORDER BY list_position(
           ['No College', 'Some College', 'Associates Degree', 'Bachelors Degree',
            'Masters Degree', 'Masters of Business Administration', 'Doctorate'],
           edu_level) NULLS LAST, edu_level) AS edu_id, edu_level
FROM (SELECT DISTINCT trim(education_lvl, ' ') AS edu_level FROM hr_staging)
WHERE edu_level IS NOT NULL
