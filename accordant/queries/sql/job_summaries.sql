WITH inputs AS (
    SELECT job_id, count(*) AS input_rows, count(copies) AS distinct_rows,
        sum(conversion_errors)::BIGINT AS conversion_errors, sum(range_violations)::BIGINT AS range_violations
    FROM runnable_job_files
    JOIN cleaned_upload_rows USING (source_id)
    LEFT JOIN clean_uploads USING (source_id, row_index)
    GROUP BY job_id
), merged AS (
    SELECT job_id, count(*) AS merged_rows FROM outer_merge_job_sources GROUP BY job_id
), outputs AS (
    SELECT job_id, count(*) AS size,
        6 * count(*) - count(iso_alpha2) - count(iso_alpha3) - count(gdp) - count(population) - count(year)
            - count(life_expectancy) AS gaps
    FROM harmonize_job_sources GROUP BY job_id
)
SELECT job_id, input_rows, coalesce(size, 0) AS output_rows,
    (input_rows - distinct_rows + coalesce(merged_rows - size, 0))::DECIMAL(38, 0) AS duplicates_removed,
    conversion_errors, range_violations, coalesce(gaps, 0) AS missing_after,
    coalesce(10000 - round_even(2500 * gaps / (7 * size), 0)
        - round_even(1500 * least(conversion_errors, size) / size, 0)
        - round_even(1500 * least(range_violations, size) / size, 0), 0) / 100 AS quality_after
FROM inputs LEFT JOIN merged USING (job_id) LEFT JOIN outputs USING (job_id)
