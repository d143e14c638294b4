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
), lines (member, above, steps) AS (
    SELECT emp_id, emp_id, 0 FROM rooted
    UNION ALL
    SELECT member, manager_id, steps + 1
    FROM lines JOIN links ON emp_id = above AND manager_id IS NOT NULL
), pay AS (
    SELECT emp_id AS member, sum(salary) AS salary
    FROM employee_job_history WHERE end_dt IS NULL GROUP BY emp_id
)
SELECT above AS emp_id, count(*) FILTER (steps = 1) AS direct_reports, count(*) AS all_reports,
       max(steps) AS levels_below, count(salary) AS current_reports,
       coalesce(sum(salary), 0)::DECIMAL(20, 2) AS current_salary_total
FROM lines LEFT JOIN pay USING (member)
WHERE steps > 0
GROUP BY above
