SELECT source_id, row_index,
    max(coalesce(country_name, '')) FILTER (field = 'country_name') AS country_name,
    max(iso_alpha2) FILTER (field = 'country_name') AS iso_alpha2,
    max(iso_alpha3) FILTER (field = 'country_name') AS iso_alpha3,
    max(value) FILTER (field = 'gdp') AS gdp,
    max(value) FILTER (field = 'population') AS population,
    (max(value) FILTER (field = 'year'))::INT AS year,
    max(value) FILTER (field = 'life_expectancy') AS life_expectancy,
    list({'text': if(is_numeric, NULL, cell), 'number': number} ORDER BY column_index) FILTER (field IS NULL) AS extras,
    count(cell) FILTER (field NOT IN ('country_name', 'year') AND reading IS NULL) AS conversion_errors,
    count(reading) FILTER (value IS NULL) AS range_violations
FROM cleaned_upload_cells GROUP BY source_id, row_index
