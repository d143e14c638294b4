WITH inserted AS (
    SELECT * FROM job_title
    UNION ALL
    SELECT coalesce(max(title_id), 0) + 1, 'Web Programmer' FROM job_title
    HAVING count(*) FILTER (title_nm = 'Web Programmer') = 0
), renamed AS (
    SELECT title_id,
           if(title_nm = 'Web Programmer' AND 'Web Developer' NOT IN (SELECT title_nm FROM inserted),
              'Web Developer', title_nm) AS title_nm
    FROM inserted
), deleted AS (
    SELECT * FROM renamed
    WHERE title_nm <> 'Web Developer' OR title_id IN (SELECT title_id FROM employee_job_history)
)
SELECT 1 AS step, * FROM inserted
UNION ALL SELECT 2, * FROM renamed
UNION ALL SELECT unnest([3, 4]), * FROM deleted
UNION ALL
SELECT 4, max(title_id) + 1, 'Web Programmer' FROM inserted
HAVING 'Web Programmer' NOT IN (SELECT title_nm FROM deleted)
