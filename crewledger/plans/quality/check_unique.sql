WITH claimed (title_nm, title_id, change_id) AS (
    SELECT title_nm, title_id, NULL FROM job_title
    UNION SELECT title_nm, NULL, change_id FROM hr_change WHERE action = 'ADD_TITLE'
    UNION SELECT new_title_nm, NULL, change_id FROM hr_change WHERE action = 'RENAME_TITLE'
)
SELECT title_nm, count(*) AS claims, min(title_id) AS stored_title_id,
       min(change_id) AS first_change_id
FROM claimed
GROUP BY title_nm
HAVING count(title_nm) > 1
