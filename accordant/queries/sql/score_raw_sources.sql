SELECT source_table, row_count,
    round_even(2500 * missing_cells / (size * column_count), 0) / 100 AS missing_points,
    round_even(1000 * duplicate_rows / size, 0) / 100 AS duplicate_points,
    CASE WHEN label_count > 0 THEN round_even(2000 * unresolved_labels / label_count, 0) / 100
        WHEN size > 0 THEN 20 END AS unresolved_points,
    round_even(1500 * least(conversion_failures, size) / size, 0) / 100 AS conversion_points,
    coalesce(round(100 - missing_points - duplicate_points - unresolved_points - conversion_points, 2), 0) AS score
FROM (SELECT *, nullif(row_count, 0) AS size FROM source_defects)
