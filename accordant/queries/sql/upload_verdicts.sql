-- The quality report of each readable upload without its freely worded messages.
WITH rejected AS (
    SELECT source_id, sum(COLUMNS(['conversion_errors', 'range_violations']))::BIGINT FROM cleaned_upload_rows GROUP BY 1
), outputs AS (
    SELECT source_id, count(*) AS size,
        6 * count(*) - count(iso_alpha2) - count(iso_alpha3) - count(gdp) - count(population) - count(year)
            - count(life_expectancy) AS gaps
    FROM upload_datasets GROUP BY source_id
), verdicts AS (
    SELECT id::BIGINT AS source_id, failed_checks FROM gate_verdicts WHERE kind = 'upload'
)
SELECT source_id, row_count AS input_rows, coalesce(size, 0) AS output_rows,
    missing_cells AS missing_before, coalesce(gaps, 0) AS missing_after, conversion_errors, range_violations,
    round_even(10000 * missing_cells / (row_count * column_count), 0) / 10000 AS missing_ratio,
    round_even(10000 * duplicate_rows / row_count, 0) / 10000 AS duplicates_ratio,
    if(has_label, round_even(10000 * (label_count - unresolved_labels) / greatest(label_count, 1), 0) / 10000, NULL)
        AS resolved_ratio,
    score AS quality_before,
    coalesce(10000 - round_even(2500 * gaps / (7 * size), 0)
        - round_even(1500 * least(conversion_errors, size) / size, 0)
        - round_even(1500 * least(range_violations, size) / size, 0), 0) / 100 AS quality_after,
    failed_checks, if(failed_checks = [], 'completed', 'failed') AS run_status
FROM upload_defects JOIN score_uploads USING (source_id, row_count) JOIN rejected USING (source_id)
JOIN verdicts USING (source_id) LEFT JOIN outputs USING (source_id)
