WITH code_gaps AS (
    SELECT country_name, source_table, unnest([2, 3]) AS code,
        unnest([count(*) - count(iso_alpha2), count(*) - count(iso_alpha3)])::HUGEINT AS gaps
    FROM clean_sources GROUP BY country_name, source_table
), merged_gaps AS (
    SELECT list_reduce(list(gaps), lambda product, next: product * next) AS gaps
    FROM code_gaps GROUP BY country_name, code
    UNION ALL
    SELECT meetings FROM merge_meetings WHERE joining_source = 'bulletin_rows' AND coalesce(kept, offered) IS NULL
), totals AS (
    SELECT (SELECT count(*) FROM cleaned_rows) AS input_rows,
        (SELECT count(*) FROM clean_sources) AS distinct_rows,
        (SELECT coalesce(sum(rows_removed), 0) FROM merge_coverage) AS collapsed_rows,
        (SELECT coalesce(sum(gaps), 0) FROM merged_gaps) AS gaps,
        (SELECT coalesce(sum(conflicts), 0) FROM merge_conflicts) + (SELECT count(*) FROM collapse_conflicts)
            AS conflicts,
        (SELECT round_even(sum(round(score * 100) * greatest(row_count, 1)) / sum(greatest(row_count, 1)), 0) / 100
            FROM score_raw_sources) AS quality_before,
        (SELECT count(*)::INT FROM validate_harmonized WHERE NOT passed) AS checks_failed
)
SELECT input_rows, row_count AS output_rows, input_rows - distinct_rows AS exact_duplicates,
    exact_duplicates + collapsed_rows AS duplicates_removed, gaps::DECIMAL(38, 0) AS missing_before,
    missing_cells AS missing_after, conflicts, quality_before, score AS quality_after,
    19 - checks_failed AS checks_passed, checks_failed, if(checks_failed = 0, 'PASS', 'FAIL') AS validation_status
FROM totals POSITIONAL JOIN score_harmonized
