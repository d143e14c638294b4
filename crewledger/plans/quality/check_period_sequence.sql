WITH reached AS (
    SELECT *, max(coalesce(end_dt, 'infinity')) OVER (
        PARTITION BY emp_id ORDER BY start_dt, history_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
    FROM employee_job_history
    WHERE end_dt IS NULL OR end_dt >= start_dt
)
SELECT history_id, emp_id, 'ends_before_start' AS issue, (start_dt - end_dt)::INTEGER AS days
FROM employee_job_history WHERE end_dt < start_dt
UNION ALL
SELECT history_id, emp_id, 'overlap', if(isfinite(reach), (reach - start_dt)::INTEGER, NULL)
FROM reached WHERE start_dt < reach
UNION ALL
SELECT history_id, emp_id, 'gap', (start_dt - reach)::INTEGER
FROM reached WHERE start_dt - 1 > reach
