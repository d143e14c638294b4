WITH endings AS (
    SELECT emp_id, arg_min(effective_dt, change_id) AS ended_on
    FROM hr_change
    WHERE action = 'END_EMPLOYMENT' AND effective_dt IS NOT NULL
    GROUP BY emp_id
)
SELECT h.* REPLACE (coalesce(h.end_dt, ended_on) AS end_dt),
       h.end_dt IS NULL AND ended_on IS NOT NULL AS closed_now
FROM employee_job_history h LEFT JOIN endings USING (emp_id)
