WITH accepted AS (
    SELECT DISTINCT * FROM hr_change
    WHERE action = 'TRANSFER'
      AND (dept_id IS NULL OR dept_id IN (SELECT dept_id FROM department))
      AND (location_id IS NULL OR location_id IN (SELECT location_id FROM office_location))
), moves AS (
    SELECT emp_id, count(*) AS transfers,
           arg_max(dept_id, change_id) FILTER (dept_id IS NOT NULL) AS dept_id,
           arg_max(location_id, change_id) FILTER (location_id IS NOT NULL) AS location_id,
           arg_max(manager_nm, change_id) FILTER (manager_nm IS NOT NULL) AS manager_nm
    FROM accepted
    GROUP BY emp_id
)
SELECT e.* REPLACE (coalesce(m.dept_id, e.dept_id) AS dept_id,
                    coalesce(m.location_id, e.location_id) AS location_id,
                    coalesce(m.manager_nm, e.manager_nm) AS manager_nm),
       coalesce(m.transfers, 0) AS transfers
FROM employee e LEFT JOIN moves m ON m.emp_id = e.emp_id
