SELECT owner_id, count(row_count) AS accepted_files, count(*) - count(row_count) AS rejected_files,
    coalesce(sum(row_count), 0)::BIGINT AS row_count, coalesce(sum(malformed_rows), 0)::BIGINT AS malformed_rows,
    sum(octet_length(file_bytes))::BIGINT AS byte_count, max(created_at) AS last_upload_at
FROM uploads JOIN register_uploads USING (source_id, owner_id) GROUP BY owner_id
