-- One row per distinct cleaned row and figure, also where the figure is null.
SELECT source_table, priority, row_id, country_name,
    unnest(['gdp', 'population', 'year', 'life_expectancy']) AS field,
    unnest([gdp, population, year, life_expectancy]) AS value
FROM cleaned_rows SEMI JOIN clean_sources USING (source_table, row_id)
