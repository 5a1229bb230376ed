SELECT job_id, quality_before, quality_after,
    unnest(['missing', 'duplicate', 'unresolved', 'conversion', 'range', 'schema']) AS defect,
    unnest([missing_points, duplicate_points, unresolved_points, conversion_points, 0, schema_points]) AS points_before,
    round_even(unnest([
        2500 * missing_after, 0, 0,
        7 * 1500 * least(conversion_errors, output_rows), 7 * 1500 * least(range_violations, output_rows), 0
    ]) / nullif(7 * output_rows, 0), 0) / 100 AS points_after
FROM job_summaries JOIN weighted_job_scores USING (job_id)
