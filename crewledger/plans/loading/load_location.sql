WITH places AS (
    SELECT trim(location, ' ') AS location_nm,
           if(trim(city, ' ') = 'Minnapolis', 'Minneapolis', trim(city, ' ')) AS city, state
    FROM hr_staging
    WHERE COLUMNS(['location', 'city', 'state']) IS NOT NULL
), prevailing AS (
    SELECT * FROM places
    GROUP BY location_nm, city, state
    QUALIFY row_number() OVER (PARTITION BY location_nm ORDER BY count(*) DESC, city, state) = 1
)
SELECT row_number() OVER (ORDER BY location_nm) AS location_id, * FROM prevailing
