WITH RECURSIVE in_force AS (
    SELECT * FROM grant_log g
    WHERE g.action = 'GRANT' AND g.table_name IS NOT NULL AND NOT EXISTS (
        SELECT 1 FROM grant_log r
        WHERE r.action = 'REVOKE' AND r.seq > g.seq AND r.grantee = g.grantee
          AND r.table_name = g.table_name AND r.privilege_type = g.privilege_type
          AND (r.column_name IS NULL OR r.column_name = g.column_name))
), covered AS (
    SELECT DISTINCT g.grantee, g.table_name, c.column_name, g.privilege_type
    FROM in_force g JOIN catalog_column c
      ON c.table_name = g.table_name AND c.column_name = coalesce(g.column_name, c.column_name)
), members AS (
    SELECT grantee, role_name FROM grant_log
    WHERE privilege_type = 'MEMBER' AND action IN ('GRANT', 'REVOKE')
    GROUP BY ALL
    HAVING arg_max(action, seq) = 'GRANT'
), exposed (grantee, table_name, hops, granted_to) USING KEY (grantee, table_name) AS (
    SELECT DISTINCT grantee, table_name, 0, grantee FROM covered
    WHERE privilege_type = 'SELECT' AND column_name IN ('salary', 'SALARY')
    UNION ALL
    SELECT m.grantee, e.table_name, min(e.hops) + 1, min(e.granted_to)
    FROM exposed e
    JOIN members m ON m.role_name = e.grantee
    ANTI JOIN recurring.exposed seen ON seen.grantee = m.grantee AND seen.table_name = e.table_name
    GROUP BY m.grantee, e.table_name
)
SELECT * FROM exposed
