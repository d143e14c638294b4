WITH targets AS (
    SELECT c.statement_id, t.title_id
    FROM hr_change c JOIN job_title t ON t.title_nm = c.title_nm AND c.action = 'DROP_TITLE'
), refused AS (
    SELECT statement_id FROM targets SEMI JOIN employee_job_history USING (title_id)
)
SELECT title_id, title_nm,
       (SELECT count(*) FROM employee_job_history h WHERE h.title_id = t.title_id)
           AS referencing_rows,
       CASE WHEN title_id IN (SELECT title_id FROM targets ANTI JOIN refused USING (statement_id))
            THEN 'deleted'
            WHEN title_id IN (SELECT title_id FROM targets) THEN 'refused'
            ELSE 'kept' END AS outcome
FROM job_title t
