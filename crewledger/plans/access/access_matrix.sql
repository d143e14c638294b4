WITH in_force AS (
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
), cells AS (
    SELECT *, unnest(['SELECT', 'INSERT', 'UPDATE', 'DELETE']) AS privilege_type
    FROM (SELECT DISTINCT grantee FROM grant_log), catalog_column
)
SELECT grantee, table_name, privilege_type, count(v.column_name) AS granted_columns,
       count(*) AS total_columns,
       CASE granted_columns WHEN 0 THEN 'none' WHEN total_columns THEN 'all' ELSE 'some' END
           AS access_level
FROM cells LEFT JOIN covered v USING (grantee, table_name, column_name, privilege_type)
GROUP BY grantee, table_name, privilege_type
