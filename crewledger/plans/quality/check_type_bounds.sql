WITH cells AS (
    UNPIVOT (SELECT * EXCLUDE (batch_id, received_at) FROM hr_sheet)
    ON COLUMNS(* EXCLUDE (line_id)) INTO NAME column_name VALUE cell_text
)
SELECT line_id, column_name, cell_text, CASE
    WHEN column_name IN ('hire_dt', 'start_dt', 'end_dt') THEN
        if(regexp_full_match(cell_text, '[ \t]*\d{4}-\d\d-\d\d[ \t]*')
           AND year(TRY_CAST(cell_text AS DATE)) >= 1, NULL, 'bad_date')
    WHEN column_name = 'salary' THEN CASE
        WHEN NOT regexp_full_match(cell_text, '[ \t]*[+-]?\d+[ \t]*')
          OR TRY_CAST(cell_text AS INTEGER) IS NULL THEN 'bad_integer'
        WHEN abs(TRY_CAST(cell_text AS BIGINT)) >= 100000000 THEN 'decimal_overflow' END
    WHEN length(rtrim(cell_text, ' ')) > CASE
        WHEN column_name = 'emp_id' THEN 8 WHEN column_name = 'state' THEN 2
        WHEN column_name IN ('email', 'job_title', 'address') THEN 100 ELSE 50 END THEN 'too_long'
    END AS violation
FROM cells
WHERE cell_text <> '' AND violation IS NOT NULL
