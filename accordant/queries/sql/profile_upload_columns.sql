SELECT source_id, column_index, column_name, count(cell) AS non_null_count, count(*) - count(cell) AS missing_count,
    round_even(10000 * missing_count / count(*), 0) / 100 AS missing_percentage,
    if(is_numeric, count(DISTINCT number), count(DISTINCT cell)) + least(missing_count, 1) AS unique_count,
    min(number) AS min_value, max(number) AS max_value, avg(number) AS mean_value
FROM upload_cells GROUP BY source_id, column_index, column_name, is_numeric
