SELECT *, bool_and(cell IS NULL OR number IS NOT NULL) OVER (PARTITION BY source_id, column_index) AS is_numeric
FROM (
    SELECT *, if(regexp_full_match(cell, ' *[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)? *'), cell::DOUBLE, NULL) AS number
    FROM load_uploads
)
