WITH RECURSIVE changes AS (
    SELECT DISTINCT change_id, changed_by, action, changed_at FROM hr_change
), needs (action, privilege_type, table_name) AS (
    VALUES ('TRANSFER', 'UPDATE', 'employee'),
           ('END_EMPLOYMENT', 'UPDATE', 'employee_job_history'),
           ('NEW_POSITION', 'INSERT', 'employee_job_history'),
           ('NEW_POSITION', 'UPDATE', 'employee_job_history'),
           ('ADD_TITLE', 'INSERT', 'job_title'),
           ('RENAME_TITLE', 'UPDATE', 'job_title'),
           ('DROP_TITLE', 'DELETE', 'job_title')
), log AS (
    FROM grant_log WHERE action IN ('GRANT', 'REVOKE')
), reached (change_id, changed_at, grantee) AS (
    SELECT change_id, changed_at, changed_by FROM changes
    UNION
    SELECT change_id, changed_at, role_name
    FROM reached JOIN log USING (grantee)
    WHERE privilege_type = 'MEMBER' AND logged_at <= changed_at
    GROUP BY change_id, changed_at, grantee, role_name
    HAVING arg_max(action, seq) = 'GRANT'
), held AS (
    SELECT change_id, log.privilege_type, grantee = changed_by AS own
    FROM changes JOIN needs USING (action) JOIN reached USING (change_id, changed_at)
    JOIN log USING (grantee, privilege_type, table_name)
    WHERE column_name IS NULL AND logged_at <= changed_at
    GROUP BY change_id, log.privilege_type, grantee, changed_by
    HAVING arg_max(log.action, seq) = 'GRANT'
)
SELECT change_id, changed_by, action,
       CASE (SELECT count(*) FROM needs WHERE needs.action = changes.action)
           WHEN 0 THEN 'unknown_action'
           WHEN count(DISTINCT privilege_type) FILTER (own) THEN 'own'
           WHEN count(DISTINCT privilege_type) THEN 'inherited'
           ELSE 'unauthorized' END AS verdict
FROM changes LEFT JOIN held USING (change_id)
GROUP BY change_id, changed_by, action
