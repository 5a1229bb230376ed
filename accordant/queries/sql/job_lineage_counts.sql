WITH events AS (
    SELECT source_id, unnest([
        if(column_name != field, 'SCHEMA_MAPPING', NULL),
        CASE
            WHEN cell IS NULL THEN NULL
            WHEN field = 'country_name' THEN if(resolved AND cell != country_name, 'COUNTRY_NORMALIZATION', NULL)
            WHEN field = 'year' AND NOT is_numeric THEN if(value IS NULL, NULL, 'DATE_NORMALIZATION')
            WHEN reading IS NULL THEN 'CONVERSION_ERROR'
            WHEN value IS NULL THEN 'RANGE_VIOLATION'
            WHEN NOT is_numeric AND trim(cell, ' ') != printf('%g', value) THEN 'NUMERIC_CLEANING'
        END
    ]) AS kind
    FROM cleaned_upload_cells WHERE field IS NOT NULL
    UNION ALL
    SELECT source_id, 'DUPLICATE_RESOLUTION'
    FROM cleaned_upload_rows ANTI JOIN clean_uploads USING (source_id, row_index)
)
SELECT job_id, kind, count(*) AS event_count, count(DISTINCT source_id) AS file_count
FROM loadable_job_files JOIN events USING (source_id) WHERE kind IS NOT NULL GROUP BY ALL
