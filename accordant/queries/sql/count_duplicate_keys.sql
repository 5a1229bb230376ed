WITH sizes AS (
    SELECT source_table, 'label' AS key_name, label IS NOT NULL AS complete, count(*) AS size
    FROM cleaned_rows GROUP BY source_table, label
    UNION ALL
    SELECT source_table, 'country_name', true, count(*) FROM cleaned_rows GROUP BY source_table, country_name
    UNION ALL
    SELECT source_table, 'country_name+year', year IS NOT NULL, count(*)
    FROM cleaned_rows GROUP BY source_table, country_name, year
), wanted AS (
    SELECT DISTINCT source_table, unnest(['label', 'country_name', 'country_name+year']) AS key_name FROM source_columns
)
SELECT source_table, key_name, count(*) FILTER (size > 1 AND complete) AS duplicate_groups,
    coalesce(sum(size) FILTER (size > 1), 0)::BIGINT AS duplicate_rows, coalesce(sum(size - 1), 0)::BIGINT AS extra_rows
FROM wanted LEFT JOIN sizes USING (source_table, key_name) GROUP BY ALL
