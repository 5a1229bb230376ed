SELECT source_table, row_id, field, raw_text, value, try_cast(replace(raw_text, ',', '') AS DOUBLE) AS full_value,
    CASE WHEN contains(raw_text, ',') THEN 'comma' WHEN raw_text ILIKE '%e%' THEN 'exponent' ELSE 'sign' END AS loss
FROM extract_numbers JOIN source_cells USING (source_table, row_id, field)
WHERE (plain_number IS NOT NULL OR regexp_full_match(raw_text, ' *[-+]?\d{1,3}(,\d{3})+(\.\d+)? *'))
    AND full_value != value
