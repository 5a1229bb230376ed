WITH outcomes AS (
    SELECT job_id,
        CASE
            WHEN job_id NOT IN (SELECT job_id FROM job_sources) THEN 'NO_SOURCES'
            WHEN job_id NOT IN (SELECT job_id FROM loadable_job_files) THEN 'SOURCE_NOT_FOUND'
            WHEN validation_status IS NULL THEN 'UNKNOWN_POLICY'
            WHEN validation_status = 'FAIL' THEN 'VALIDATION_FAILED'
        END AS error_code,
        row_count, failed_checks
    FROM job_requests LEFT JOIN gate_verdicts ON kind = 'job' AND id = job_id::VARCHAR
)
SELECT job_id, if(error_code IS NULL, 'succeeded', 'failed') AS job_status, error_code, row_count, failed_checks
FROM outcomes
