WITH flagged AS (
    SELECT *, coalesce(start_dt - 1 > max(coalesce(end_dt, 'infinity')) OVER (
        PARTITION BY emp_id ORDER BY start_dt, history_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS begins
    FROM employee_job_history
    WHERE end_dt IS NULL OR end_dt >= start_dt
), numbered AS (
    SELECT *, (count_if(begins) OVER (PARTITION BY emp_id ORDER BY start_dt, history_id))::INTEGER
        AS spell_no
    FROM flagged
)
SELECT emp_id, spell_no, min(start_dt) AS spell_start,
       if(count(end_dt) = count(*), max(end_dt), NULL) AS spell_end, count(*) AS periods,
       (spell_end - spell_start + 1)::INTEGER AS service_days
FROM numbered
GROUP BY emp_id, spell_no
