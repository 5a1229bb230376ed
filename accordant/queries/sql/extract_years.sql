SELECT source_table, row_id, year FROM source_cells LEFT JOIN text_readings USING (cell) WHERE field = 'year'
