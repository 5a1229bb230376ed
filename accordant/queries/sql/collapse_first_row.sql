SELECT row_id, country_name, iso_alpha2, iso_alpha3, gdp, population, year, life_expectancy,
    count(*) OVER subject - 1 AS rows_removed
FROM cleaned_bulletins
WINDOW subject AS (PARTITION BY country_name, year)
QUALIFY row_id = min(row_id) OVER subject
