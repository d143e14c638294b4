WITH service AS (
    SELECT emp_id, count(history_id) AS periods,
           if(count(end_dt) = count(history_id), max(end_dt), NULL) AS left_on,
           (left_on + INTERVAL 7 YEAR)::DATE AS retain_until
    FROM employee LEFT JOIN employee_job_history USING (emp_id)
    GROUP BY emp_id
)
SELECT emp_id, periods,
       CASE WHEN periods = 0 THEN 'no_history' WHEN left_on IS NULL THEN 'active'
            WHEN retain_until >= DATE '2024-12-31' THEN 'retain' ELSE 'minimum_met' END AS status,
       left_on, retain_until
FROM service
