-- Every row of the three sources with its canonical values, duplicates included.
WITH metrics AS (
    SELECT source_table, row_id,
        max(value) FILTER (field = 'gdp') AS gdp,
        max(value) FILTER (field = 'population') AS population,
        max(value) FILTER (field = 'life_expectancy') AS life_expectancy,
        count(*) FILTER (outcome = 'MISSING') AS missing_cells,
        count(*) FILTER (outcome = 'CONVERSION_ERROR') AS conversion_errors,
        count(*) FILTER (outcome = 'RANGE_VIOLATION') AS range_violations
    FROM extract_numbers GROUP BY ALL
), raw AS (
    SELECT source_table, row_id, priority,
        max(cell) FILTER (field = 'country_name') AS label,
        max(cell) FILTER (field = 'year') AS year_text,
        max(cell) FILTER (field IS NULL) AS footnote
    FROM source_cells GROUP BY ALL
)
SELECT * FROM raw
JOIN resolve_countries USING (source_table, row_id)
JOIN metrics USING (source_table, row_id)
LEFT JOIN extract_years USING (source_table, row_id)
