SELECT job_id, earlier.job_status AS status_before, earlier.job_status IN ('queued', 'running') AS rerun,
    if(rerun, outcome.job_status, earlier.job_status) AS job_status, if(rerun, error_code, NULL) AS error_code,
    if(rerun, row_count, NULL) AS row_count
FROM apply_job_updates AS earlier JOIN run_service_jobs AS outcome USING (job_id)
