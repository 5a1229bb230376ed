WITH dated AS (
    SELECT *,
        row_id = min(row_id) OVER (PARTITION BY source_table, country_name, year) AS is_first,
        (NOT is_first, if(is_first, priority, -priority), row_id) AS turn
    FROM cleaned_rows WHERE year IS NOT NULL
)
SELECT country_name, arg_min(COLUMNS(['iso_alpha2', 'iso_alpha3', 'gdp', 'population']), turn), year,
    arg_min(life_expectancy, turn) AS life_expectancy, count(*) AS row_count
FROM dated GROUP BY country_name, year
