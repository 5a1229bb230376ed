-- Every upload harmonized on its own.
SELECT source_id, nullif(country_name, 'NAN') AS country_name,
    arg_min(COLUMNS(['iso_alpha2', 'iso_alpha3', 'gdp', 'population', 'year', 'life_expectancy']), row_index)
FROM cleaned_upload_rows WHERE country_name IS NOT NULL GROUP BY 1, 2
