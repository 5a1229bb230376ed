SELECT source_table, column_name,
    count(*) FILTER (NOT is_missing) AS non_null_count,
    count(*) FILTER (is_missing) AS missing_count,
    round_even(10000 * missing_count / greatest(count(row_id), 1), 0) / 100 AS missing_percentage,
    count(DISTINCT cell) + count(DISTINCT number) + least(missing_count, 1) AS unique_count,
    min(plain_number) AS min_value, max(plain_number) AS max_value, avg(plain_number) AS mean_value
FROM source_columns LEFT JOIN source_cells USING (source_table, column_name)
GROUP BY source_table, column_name
