-- The order in which a name's rows supply values: first rows by priority, then the rest from the last source back.
SELECT *,
    row_id = min(row_id) OVER (PARTITION BY source_table, country_name) AS is_first,
    (NOT is_first, if(is_first, priority, -priority), row_id) AS turn
FROM cleaned_rows
