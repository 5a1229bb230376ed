SELECT source_table, column_name, coalesce(raw_text, if(raw_number IS NULL, '(null)', '(nan)')) AS marker,
    count(*) AS cell_count
FROM source_cells WHERE is_missing GROUP BY ALL
