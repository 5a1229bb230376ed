SELECT provider, nullif(country_name, 'NAN') AS country_name,
    arg_min(COLUMNS(['iso_alpha2', 'iso_alpha3', 'gdp', 'population', 'year', 'life_expectancy']), row_id)
FROM cleaned_bulletins GROUP BY 1, 2
