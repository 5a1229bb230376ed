SELECT source_id, uploads.owner_id, uploads.file_name, header IS NOT NULL AS accepted, row_count, malformed_rows,
    header AS column_names, if(accepted, NULL, 'INVALID_CSV') AS error_code
FROM uploads LEFT JOIN readable_files USING (source_id)
