-- The profile of each source without its freely worded issues.
WITH cells AS (
    SELECT *, count(*) OVER (PARTITION BY source_table, column_name, cell) AS repeats
    FROM source_cells LEFT JOIN text_readings USING (cell)
)
SELECT source_table, count(DISTINCT row_id) AS row_count, count(DISTINCT column_name)::INT AS column_count,
    count(*) FILTER (is_missing) AS missing_cells,
    count(*) FILTER (cells.field = 'country_name' AND repeats > 1) AS duplicate_rows,
    count(cell) FILTER (cells.field = 'country_name') AS label_count,
    count(cell) FILTER (cells.field = 'country_name' AND NOT resolved) AS unresolved_labels,
    count(cell) FILTER (plain_number IS NULL) AS conversion_failures
FROM source_columns LEFT JOIN cells USING (source_table, column_name)
GROUP BY source_table
