WITH targets AS (
    SELECT 'NoMgr' AS grantee
    UNION
    SELECT grantee FROM grant_log
    WHERE privilege_type = 'MEMBER' AND role_name = 'NoMgr' AND action IN ('GRANT', 'REVOKE')
    GROUP BY grantee HAVING arg_max(action, seq) = 'GRANT'
), policy (step, action, table_name, column_name) AS (
    SELECT 1, 'GRANT', unnest(['employee', 'department', 'job_title', 'office_location',
                               'education_level', 'vw_employee_public']), NULL
    UNION ALL SELECT 1, 'GRANT', 'employee_job_history',
                     unnest(['history_id', 'emp_id', 'title_id', 'start_dt', 'end_dt'])
    UNION ALL SELECT 2, 'REVOKE', 'vw_employee_full', NULL
    UNION ALL SELECT 2, 'REVOKE', 'employee_job_history', 'salary'
), logs AS (
    SELECT unnest([false, true]) AS later, seq, action, grantee, table_name, column_name
    FROM grant_log SEMI JOIN targets USING (grantee) WHERE privilege_type = 'SELECT'
    UNION ALL
    SELECT true, step + (SELECT coalesce(max(seq), 0) FROM grant_log), action, grantee, table_name,
           column_name
    FROM targets, policy
), listed AS (
    SELECT later, grantee, table_name, unnest([g.column_name, c.column_name]) AS column_name
    FROM logs g JOIN catalog_column c USING (table_name)
    WHERE action = 'GRANT' AND coalesce(g.column_name = c.column_name, true) AND NOT EXISTS (
        FROM logs r
        WHERE r.action = 'REVOKE' AND r.later = g.later AND r.seq > g.seq AND r.grantee = g.grantee
          AND r.table_name = g.table_name
          AND (r.column_name IS NULL OR r.column_name = g.column_name))
)
SELECT grantee, table_name, column_name,
       CASE WHEN bool_and(later) THEN 'added' WHEN bool_or(later) THEN 'kept' ELSE 'removed' END
           AS outcome
FROM listed
GROUP BY ALL
