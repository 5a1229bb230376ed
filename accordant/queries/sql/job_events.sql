-- The transformation log of every runnable job, without its freely worded reasons.
WITH cells AS (
    SELECT job_id, source_id, row_index, filled.country_name, field, column_name, cell, unnest([
        if(column_name != field, 'SCHEMA_MAPPING', NULL),
        CASE
            WHEN cell IS NULL THEN NULL
            WHEN field = 'country_name' THEN if(resolved AND cell != raw.country_name, 'COUNTRY_NORMALIZATION', NULL)
            WHEN field = 'year' THEN if(value IS NULL OR is_numeric, NULL, 'DATE_NORMALIZATION')
            WHEN reading IS NULL THEN 'CONVERSION_ERROR'
            WHEN value IS NULL THEN 'RANGE_VIOLATION'
            WHEN NOT is_numeric AND trim(cell, ' ') != printf('%g', value) THEN 'NUMERIC_CLEANING'
        END,
        if(value IS NULL, 'MISSING_VALUE', NULL)
    ]) AS kind,
    CASE field WHEN 'gdp' THEN gdp WHEN 'population' THEN population WHEN 'year' THEN filled.year
        WHEN 'life_expectancy' THEN life_expectancy END AS result
    FROM cleaned_upload_cells AS raw JOIN imputed_job_rows AS filled USING (source_id, row_index)
    WHERE field IS NOT NULL
)
SELECT job_id, source_id, row_index, country_name, field, kind, column_name AS source_column,
    if(kind = 'MISSING_VALUE', NULL, cell) AS original_text,
    if(kind IN ('NUMERIC_CLEANING', 'DATE_NORMALIZATION', 'MISSING_VALUE'), result, NULL) AS new_number
FROM cells WHERE kind != 'MISSING_VALUE' OR kind = 'MISSING_VALUE' AND result IS NOT NULL
UNION ALL BY NAME (
    SELECT job_id, source_id, row_index, country_name, '*' AS field, 'DUPLICATE_RESOLUTION' AS kind
    FROM imputed_job_rows
    QUALIFY row_index > min(row_index) OVER (
        PARTITION BY job_id, source_id, country_name, iso_alpha2, iso_alpha3, gdp, population, year, life_expectancy, extras
    )
)
UNION ALL BY NAME
SELECT job_id, country_name, field, 'DUPLICATE_RESOLUTION' AS kind, selected_value AS new_number
FROM job_collapse_conflicts WHERE value_number = 1 AND selected_value IS NOT NULL
