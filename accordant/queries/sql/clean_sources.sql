SELECT source_table, min(row_id) AS row_id,
    country_name, iso_alpha2, iso_alpha3, gdp, population, year, life_expectancy, count(*) AS copies
FROM cleaned_rows
GROUP BY source_table, country_name, iso_alpha2, iso_alpha3, gdp, population, year, life_expectancy, footnote
