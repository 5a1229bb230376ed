WITH ranked AS (
    SELECT *,
        row_index = min(row_index) OVER (PARTITION BY source_id, country_name) AS is_first,
        (NOT is_first, if(is_first, source_id, -source_id), row_index) AS turn
    FROM cleaned_upload_rows WHERE country_name IS NOT NULL
)
SELECT nullif(country_name, 'NAN') AS country_name,
    arg_min(COLUMNS(['iso_alpha2', 'iso_alpha3', 'gdp', 'population', 'year', 'life_expectancy']), turn),
    count(DISTINCT source_id) AS file_count, count(*) AS row_count
FROM ranked GROUP BY 1
