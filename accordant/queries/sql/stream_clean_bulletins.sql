SELECT row_id, provider, received_at, country_name, iso_alpha2, iso_alpha3, gdp, population, year, life_expectancy,
    resolved, (conversion_errors + range_violations)::INT AS rejected_cells
FROM cleaned_bulletins
