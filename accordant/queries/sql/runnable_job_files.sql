-- The files of the loadable jobs that have a known conflict policy, with the job's options.
SELECT job_id, source_id, priority,
    coalesce(options ->> 'conflict_policy', 'keep_first_non_null') AS policy,
    if((options ->> 'year_imputation') = 'default' AND json_type(options, '$.default_year') IN ('BIGINT', 'UBIGINT'),
        try_cast(options ->> 'default_year' AS INT), NULL) AS default_year,
    (options ->> 'missing_imputation') IN ('mean', 'column_mean') AS fills_means
FROM loadable_job_files
JOIN (SELECT job_id, try_cast(config_json AS JSON) AS options FROM job_requests) USING (job_id)
WHERE policy IN ('keep_first_non_null', 'keep_first_row')
