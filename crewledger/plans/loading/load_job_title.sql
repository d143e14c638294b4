SELECT row_number() OVER (ORDER BY title_nm) AS title_id, title_nm
FROM (SELECT DISTINCT trim(job_title, ' ') AS title_nm FROM hr_staging)
WHERE title_nm IS NOT NULL
