SELECT nullif(country_name, 'NAN') AS country_name,
    arg_min(COLUMNS(['iso_alpha2', 'iso_alpha3', 'gdp', 'population']), priority),
    arg_min(if(source_table = 'economy_rows', NULL, coalesce(year, 2023)), priority) AS year,
    arg_min(if(life_expectancy BETWEEN 20 AND 100, life_expectancy, NULL), priority) AS life_expectancy
FROM ranked_rows WHERE is_first GROUP BY 1
