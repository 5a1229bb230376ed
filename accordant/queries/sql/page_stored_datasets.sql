SELECT row_id, dataset_id, country_name,
    (row_number() OVER by_name - 1) // 50 + 1 AS page_number,
    ((row_number() OVER by_name - 1) % 50 + 1)::INT AS line_number,
    (count(*) OVER (PARTITION BY dataset_id) + 49) // 50 AS page_count
FROM stored_rows WINDOW by_name AS (PARTITION BY dataset_id ORDER BY country_name NULLS LAST, row_id)
