SELECT source_id, column_index, column_name, count(number) AS number_cells, count(cell) - count(number) AS text_cells,
    if(bool_and(is_numeric), 'numeric', 'text') AS data_type
FROM upload_cells GROUP BY ALL
