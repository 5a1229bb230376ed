SELECT country_name,
    arg_min(COLUMNS(['iso_alpha2', 'iso_alpha3', 'gdp', 'population']), row_id),
    arg_min(year, row_id) AS year,
    arg_min(life_expectancy, row_id) AS life_expectancy,
    count(*) AS row_count,
    min(row_id) AS first_row_id
FROM cleaned_bulletins GROUP BY 1
