-- The transformation log without its freely worded reasons.
WITH events AS (
    SELECT source_table, row_id, field, 'SCHEMA_MAPPING' AS kind FROM source_cells WHERE field != column_name
    UNION ALL BY NAME
    SELECT source_table, row_id, 'country_name' AS field, 'COUNTRY_NORMALIZATION' AS kind, country_name AS new_name
    FROM cleaned_rows WHERE resolved AND label != country_name
    UNION ALL BY NAME
    SELECT source_table, row_id, field, outcome AS kind FROM extract_numbers WHERE outcome NOT IN ('OK', 'MISSING')
    UNION ALL BY NAME
    SELECT source_table, row_id, field, 'NUMERIC_CLEANING' AS kind, value AS new_number
    FROM extract_numbers JOIN source_cells USING (source_table, row_id, field)
    WHERE trim(cell, ' ') != printf('%g', value)
    UNION ALL BY NAME
    SELECT source_table, row_id, 'year' AS field, 'DATE_NORMALIZATION' AS kind, year AS new_number
    FROM extract_years WHERE year IS NOT NULL
    UNION ALL BY NAME
    SELECT source_table, row_id, '*' AS field, 'DUPLICATE_RESOLUTION' AS kind
    FROM cleaned_rows ANTI JOIN clean_sources USING (source_table, row_id)
)
SELECT source_table, row_id, field, kind, cell AS original_text, number AS original_number, new_name, new_number
FROM events LEFT JOIN source_cells USING (source_table, row_id, field)
