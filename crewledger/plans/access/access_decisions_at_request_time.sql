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
), requests AS (
    SELECT DISTINCT * FROM access_request
), needs AS (
    SELECT q.* REPLACE (c.column_name AS column_name)
    FROM requests q JOIN catalog_column c
      ON c.table_name = q.table_name AND q.column_name IN ('*', c.column_name)
), verdicts AS (
    SELECT request_id, count(v.column_name) = count(*) AS allowed
    FROM needs LEFT JOIN covered v USING (grantee, table_name, column_name, privilege_type)
    GROUP BY request_id
), needs_then AS (
    SELECT request_id, EXISTS (
        SELECT 1 FROM grant_log g
        WHERE g.action = 'GRANT' AND g.logged_at <= n.requested_at AND g.grantee = n.grantee
          AND g.table_name = n.table_name AND g.privilege_type = n.privilege_type
          AND coalesce(g.column_name, n.column_name) = n.column_name AND NOT EXISTS (
            SELECT 1 FROM grant_log r
            WHERE r.action = 'REVOKE' AND r.logged_at <= n.requested_at AND r.seq > g.seq
              AND r.grantee = g.grantee AND r.table_name = g.table_name
              AND r.privilege_type = g.privilege_type
              AND (r.column_name IS NULL OR r.column_name = g.column_name))) AS met
    FROM needs n
)
SELECT request_id, grantee,
       coalesce((SELECT bool_and(met) FROM needs_then n WHERE n.request_id = q.request_id), false)
           AS allowed_then,
       coalesce(allowed, false) AS allowed_now
FROM requests q LEFT JOIN verdicts USING (request_id)
