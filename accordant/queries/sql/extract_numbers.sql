SELECT source_table, row_id, field,
    CASE
        WHEN is_missing THEN 'MISSING'
        WHEN reading IS NULL THEN 'CONVERSION_ERROR'
        WHEN reading < 0 OR field = 'life_expectancy' AND reading > 120 THEN 'RANGE_VIOLATION'
        ELSE 'OK'
    END AS outcome,
    if(outcome = 'OK', reading, NULL) AS value
FROM (SELECT *, coalesce(number, first_number) AS reading FROM source_cells LEFT JOIN text_readings USING (cell))
WHERE field IN ('gdp', 'population', 'life_expectancy')
