WITH totals AS (
    SELECT dept_nm AS department, count(*) AS headcount, (sum(salary) * 100)::HUGEINT AS cents,
           sum(count(*)) OVER () AS workforce
    FROM employee_job_history JOIN employee USING (emp_id) JOIN department USING (dept_id)
    WHERE end_dt IS NULL
    GROUP BY dept_id, dept_nm
)
SELECT department, headcount,
       (((2000 * headcount + workforce) // (2 * workforce))::INTEGER * 0.1)::DECIMAL(4, 1)
           AS workforce_pct,
       (sign(cents) * ((abs(cents) + 50 * headcount) // (100 * headcount)))::BIGINT AS avg_salary
FROM totals
