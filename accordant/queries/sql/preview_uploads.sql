SELECT source_id, row_index, list(coalesce(cell, '') ORDER BY column_index) AS cells
FROM load_uploads WHERE row_index < 20 GROUP BY ALL
