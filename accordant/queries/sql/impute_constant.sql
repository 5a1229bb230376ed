SELECT source_table, row_id, field, coalesce(value, 0) AS value, outcome != 'OK' AS imputed FROM extract_numbers
