SELECT job_id, source_id, file_name IS NOT NULL AS is_found,
    if(is_found, row_number() OVER (PARTITION BY job_id ORDER BY readable_files.created_at, source_id) - 1, NULL)::INT
        AS priority,
    file_name, bool_and(is_found) OVER (PARTITION BY job_id) AS job_loadable
FROM job_sources JOIN job_requests USING (job_id) LEFT JOIN readable_files USING (source_id, owner_id)
