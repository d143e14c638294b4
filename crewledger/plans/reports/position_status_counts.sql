SELECT if(end_dt IS NULL, 'Current', 'Historical') AS record_type, count(history_id) AS row_count
FROM employee_job_history
GROUP BY ALL
