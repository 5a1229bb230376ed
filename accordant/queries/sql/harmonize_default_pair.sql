SELECT nullif(country_name, 'NAN') AS country_name,
    arg_min(COLUMNS(['iso_alpha2', 'iso_alpha3', 'gdp', 'population']), turn),
    arg_min(year, turn) AS year,
    arg_min(life_expectancy, turn) AS life_expectancy
FROM ranked_rows WHERE source_table != 'bulletin_rows' GROUP BY 1
