SELECT owner_id,
    row_number() OVER (PARTITION BY owner_id ORDER BY created_at DESC, source_id DESC) AS source_number,
    source_id, file_name, created_at, row_count, header AS column_names
FROM readable_files
