WITH adds AS (
    SELECT DISTINCT change_id, statement_id, title_nm FROM hr_change WHERE action = 'ADD_TITLE'
), judged AS (
    SELECT *, CASE WHEN title_nm IS NULL OR length(rtrim(title_nm, ' ')) > 100 THEN 'invalid'
                   WHEN title_nm IN (SELECT title_nm FROM job_title)
                     OR change_id > min(change_id) OVER (PARTITION BY title_nm) THEN 'duplicate'
              END AS fault
    FROM adds
), outcomes AS (
    SELECT change_id, statement_id, title_nm, coalesce(fault,
           if(count(fault) OVER (PARTITION BY statement_id) > 0, 'rolled_back', 'inserted'))
           AS outcome
    FROM judged
)
SELECT *, if(outcome = 'inserted',
             (SELECT coalesce(max(title_id), 0) FROM job_title)
             + row_number() OVER (PARTITION BY outcome ORDER BY change_id), NULL) AS title_id
FROM outcomes
