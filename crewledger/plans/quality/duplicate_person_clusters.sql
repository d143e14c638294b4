WITH RECURSIVE people AS (
    SELECT emp_id, hire_dt, nullif(replace(lower(email), ' ', ''), '') AS mailbox,
           nullif(replace(lower(emp_nm), ' ', ''), '') AS name
    FROM employee
), links (one, other) AS (
    SELECT a.emp_id, b.emp_id FROM people a JOIN people b USING (mailbox)
    UNION
    SELECT a.emp_id, b.emp_id FROM people a JOIN people b USING (name, hire_dt)
), reach (emp_id, reached) AS (
    SELECT one, other FROM links WHERE one <> other
    UNION
    SELECT emp_id, other FROM reach JOIN links ON one = reached
)
SELECT emp_id, min(reached) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY emp_id
