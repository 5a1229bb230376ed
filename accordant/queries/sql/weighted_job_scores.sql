WITH files AS (
    SELECT *, sum(row_count) OVER (PARTITION BY job_id)::BIGINT AS input_rows
    FROM loadable_job_files JOIN score_uploads USING (source_id)
)
SELECT job_id, input_rows,
    list_reduce(
        list_prepend(0, list(round(COLUMNS('_points$') * 100) * row_count ORDER BY priority)),
        lambda total, share: round_even((total * input_rows + share) / input_rows, 0)
    ) / 100,
    round_even(sum(round(score * 100) * row_count) / input_rows, 0) / 100 AS quality_before
FROM files GROUP BY job_id, input_rows
