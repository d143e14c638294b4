WITH requests AS (
    SELECT t.title_id, c.new_title_nm
    FROM job_title t JOIN hr_change c ON c.title_nm = t.title_nm AND c.action = 'RENAME_TITLE'
    QUALIFY row_number() OVER (PARTITION BY t.title_id ORDER BY c.change_id DESC) = 1
), judged AS (
    SELECT *, new_title_nm IS NULL OR length(rtrim(new_title_nm, ' ')) > 100
              OR EXISTS (SELECT 1 FROM job_title o
                         WHERE o.title_nm = r.new_title_nm AND o.title_id <> r.title_id)
              OR count(*) OVER (PARTITION BY new_title_nm) > 1 AS refused
    FROM requests r
)
SELECT title_id, t.title_nm AS old_title_nm, if(NOT refused, new_title_nm, t.title_nm) AS title_nm,
       CASE WHEN refused THEN 'refused' WHEN NOT refused THEN 'renamed' ELSE 'unchanged' END
           AS outcome
FROM job_title t LEFT JOIN judged USING (title_id)
