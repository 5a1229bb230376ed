-- A row that is not counted keeps the columns of an empty table in sight.
WITH lines AS (
    SELECT COLUMNS(*)::VARCHAR, true AS counted FROM lineitem UNION ALL BY NAME SELECT NULL AS counted
), cells AS (
    SELECT column_name, text, counted,
        CASE WHEN column_name = 'l_shipdate' THEN 'timestamp'
            WHEN column_name IN ('l_returnflag', 'l_linestatus') THEN 'text' ELSE 'numeric' END AS data_type,
        if(data_type = 'numeric' AND text IN ('nan', '-nan'), NULL, text) AS cell,
        if(data_type = 'numeric' OR regexp_full_match(cell, ' *[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)? *'),
            cell::DOUBLE, NULL) AS number
    FROM lines UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE counted)))
)
SELECT column_name, data_type, count(cell) AS non_null_count, count(counted) - count(cell) AS missing_count,
    round_even(10000 * missing_count / greatest(count(counted), 1), 0) / 100 AS missing_percentage,
    if(data_type = 'numeric', count(DISTINCT number), count(DISTINCT cell)) + least(missing_count, 1) AS unique_count,
    min(number) AS min_value, max(number) AS max_value, avg(number) AS mean_value
FROM cells GROUP BY column_name, data_type
