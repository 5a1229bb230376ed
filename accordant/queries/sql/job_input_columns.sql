SELECT job_id, column_name,
    (row_number() OVER (PARTITION BY job_id ORDER BY min((priority, column_index))) - 1)::INT AS column_number,
    arg_min(source_id, priority) AS first_source_id, count(DISTINCT source_id) AS file_count
FROM loadable_job_files JOIN infer_column_types USING (source_id)
GROUP BY job_id, column_name
