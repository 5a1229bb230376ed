SELECT source_table, row_id, field, coalesce(value, mean) AS value, outcome != 'OK' AND mean IS NOT NULL AS imputed
FROM (SELECT *, avg(value) OVER (PARTITION BY source_table, field) AS mean FROM extract_numbers)
