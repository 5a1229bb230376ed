SELECT job_id, source_id, priority, count(*) OVER (PARTITION BY job_id) AS files
FROM resolve_job_sources WHERE job_loadable
