WITH ranked AS (
    SELECT *,
        row_index = min(row_index) OVER (PARTITION BY job_id, priority, country_name) AS is_first,
        (NOT is_first, if(is_first, priority, -priority), row_index) AS turn
    FROM imputed_job_rows WHERE country_name IS NOT NULL
)
SELECT job_id, nullif(country_name, 'NAN') AS country_name,
    arg_min(COLUMNS(['iso_alpha2', 'iso_alpha3', 'gdp', 'population', 'year', 'life_expectancy']), turn)
FROM ranked WHERE is_first OR policy = 'keep_first_non_null' GROUP BY 1, 2
