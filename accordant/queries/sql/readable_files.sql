SELECT source_id, owner_id, file_name, created_at, header,
    count(*) FILTER (is_kept) AS row_count, count(*) FILTER (NOT is_kept) AS malformed_rows
FROM upload_records JOIN uploads USING (source_id) GROUP BY ALL
