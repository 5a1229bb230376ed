SELECT * FROM (VALUES
    (1, 'country_name', ['country name', 'country', 'country_name', 'nation', 'countryname']),
    (2, 'year', ['year', 'yyyy', 'year_reported', 'report_year']),
    (3, 'gdp', ['gdp_2023', 'gdp', 'gdp (trillions usd)', 'gdp_usd', 'gdp_usd_trillions']),
    (4, 'population', ['population', 'pop', 'population_millions']),
    (5, 'life_expectancy', ['life_expectancy', 'life expectancy', 'lifeexpectancy', 'le'])
) AS listed(strength, field, names)
