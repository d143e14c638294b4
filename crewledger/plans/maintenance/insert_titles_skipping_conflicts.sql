SELECT title_id, title_nm FROM job_title
UNION ALL
SELECT (SELECT coalesce(max(title_id), 0) FROM job_title) + row_number() OVER (ORDER BY title_nm),
       title_nm
FROM (SELECT title_nm FROM hr_change
      WHERE action = 'ADD_TITLE' AND length(rtrim(title_nm, ' ')) <= 100
      EXCEPT SELECT title_nm FROM job_title)
