WITH saved AS (
    SELECT job_id, list_sort(list(DISTINCT dataset_id)) AS ids, count(*) AS size FROM stored_rows GROUP BY job_id
)
SELECT job_id, owner_id, row_number() OVER (PARTITION BY owner_id ORDER BY created_at DESC, job_id DESC) AS job_number,
    job_name, created_at, coalesce(ids, []) AS dataset_ids, coalesce(size, 0) AS saved_rows
FROM job_requests LEFT JOIN saved USING (job_id)
