WITH judged AS (
    SELECT *,
        CASE
            WHEN source_id IN (SELECT source_id FROM job_sources) THEN 'used_by_job'
            WHEN source_id IN (SELECT source_id FROM workspace_sources WHERE is_included) THEN 'included'
            ELSE 'deleted'
        END AS outcome,
        (SELECT count(*) FROM workspace_sources AS link WHERE link.source_id = uploads.source_id) AS links
    FROM uploads
)
SELECT source_id, owner_id, outcome, if(outcome = 'deleted', links, 0) AS links_removed,
    if(outcome = 'deleted', octet_length(file_bytes), 0) AS bytes_freed
FROM judged
