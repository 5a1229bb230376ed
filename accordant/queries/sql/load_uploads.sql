WITH kept AS (
    SELECT *, count(*) OVER (PARTITION BY source_id ORDER BY record_number) - 1 AS row_index
    FROM upload_records WHERE is_kept
)
SELECT * REPLACE (if(cell IN (SELECT marker FROM missing_markers), NULL, cell) AS cell)
FROM (
    SELECT source_id, row_index, unnest(range(len(header)))::INT AS column_index, unnest(header) AS column_name,
        unnest(cells) AS cell
    FROM kept
)
