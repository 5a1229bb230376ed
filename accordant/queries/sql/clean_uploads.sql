SELECT source_id, min(row_index) AS row_index,
    country_name, iso_alpha2, iso_alpha3, gdp, population, year, life_expectancy, count(*) AS copies
FROM cleaned_upload_rows
GROUP BY source_id, country_name, iso_alpha2, iso_alpha3, gdp, population, year, life_expectancy, extras
