SELECT job_id, owner_id,
    coalesce(arg_max(new_status, (changed_at, update_id)), 'queued') AS job_status,
    max(changed_at) FILTER (new_status = 'running') AS started_at,
    max(changed_at) FILTER (new_status IN ('succeeded', 'failed')) AS completed_at,
    last(error_message ORDER BY changed_at, update_id) FILTER (new_status = 'failed') AS error_message,
    count(DISTINCT update_id) FILTER (new_status = 'running') AS attempts
FROM job_requests LEFT JOIN job_updates USING (job_id) GROUP BY job_id, owner_id
