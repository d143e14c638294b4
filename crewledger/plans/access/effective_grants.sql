WITH in_force AS (
    SELECT * FROM grant_log g
    WHERE g.action = 'GRANT' AND g.table_name IS NOT NULL AND NOT EXISTS (
        SELECT 1 FROM grant_log r
        WHERE r.action = 'REVOKE' AND r.seq > g.seq AND r.grantee = g.grantee
          AND r.table_name = g.table_name AND r.privilege_type = g.privilege_type
          AND (r.column_name IS NULL OR r.column_name = g.column_name))
)
SELECT grantee, table_name, column_name, privilege_type, min(seq) AS granted_seq
FROM in_force
GROUP BY ALL
