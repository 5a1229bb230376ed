SELECT owner_id, job_status, count(*) AS job_count, min(coalesce(changed_at, created_at)) AS oldest_since
FROM apply_job_updates
JOIN job_requests USING (job_id, owner_id)
LEFT JOIN (SELECT job_id, max(changed_at) AS changed_at FROM job_updates GROUP BY job_id) USING (job_id)
GROUP BY ALL
