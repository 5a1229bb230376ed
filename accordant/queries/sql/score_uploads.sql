SELECT source_id, row_count,
    round_even(2500 * missing_cells / (row_count * column_count), 0) / 100 AS missing_points,
    round_even(1000 * duplicate_rows / row_count, 0) / 100 AS duplicate_points,
    if(label_count > 0, round_even(2000 * unresolved_labels / label_count, 0) / 100, if(has_label, 20, 0))
        AS unresolved_points,
    round_even(1500 * least(conversion_failures, row_count) / row_count, 0) / 100 AS conversion_points,
    if(has_label, 0, 15)::DOUBLE AS schema_points,
    round(100 - missing_points - duplicate_points - unresolved_points - conversion_points - schema_points, 2) AS score
FROM upload_defects
