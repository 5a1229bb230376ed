SELECT row_id, dataset_id, country_name, iso_alpha2, iso_alpha3,
    if(isfinite(gdp), gdp, NULL) AS gdp, if(isfinite(population), population, NULL) AS population, data_year AS year,
    if(isfinite(life_expectancy), life_expectancy, NULL) AS life_expectancy,
    len(list_filter([saved.gdp, saved.population, saved.life_expectancy], lambda metric: NOT isfinite(metric)))::INT
        AS nulled_cells
FROM stored_rows AS saved
