-- The profile of each readable upload without its freely worded issues.
WITH labels AS (
    SELECT source_id, column_index, true AS is_label FROM detect_column_roles WHERE field = 'country_name'
), cells AS (
    SELECT *, count(*) OVER (PARTITION BY source_id, column_index, cell) AS repeats
    FROM upload_cells LEFT JOIN labels USING (source_id, column_index) LEFT JOIN text_readings USING (cell)
)
SELECT source_id, count(DISTINCT row_index) AS row_count, count(DISTINCT column_index)::INT AS column_count,
    count(is_label) > 0 AS has_label,
    count(*) - count(cell) AS missing_cells,
    count(*) FILTER (is_label AND repeats > 1) AS duplicate_rows,
    count(cell) FILTER (is_label) AS label_count,
    count(cell) FILTER (is_label AND NOT resolved) AS unresolved_labels,
    count(cell) - count(number) AS conversion_failures
FROM cells GROUP BY source_id
