WITH RECURSIVE links AS (
    SELECT e.emp_id, if(count(m.emp_id) = 1, min(m.emp_id), NULL) AS manager_id,
           CASE WHEN e.manager_nm IS NULL THEN 'missing' WHEN count(m.emp_id) = 0 THEN 'unknown'
                WHEN count(m.emp_id) = 1 THEN 'resolved' ELSE 'ambiguous' END AS link
    FROM employee e LEFT JOIN employee m ON m.emp_nm = e.manager_nm
    GROUP BY e.emp_id, e.manager_nm
), rooted (emp_id, top_id, depth) AS (
    SELECT emp_id, emp_id, 0 FROM links WHERE manager_id IS NULL
    UNION ALL
    SELECT l.emp_id, r.top_id, r.depth + 1 FROM links l JOIN rooted r ON l.manager_id = r.emp_id
)
SELECT *, top_id IS NULL AS loops FROM links LEFT JOIN rooted USING (emp_id)
