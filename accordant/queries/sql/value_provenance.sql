SELECT country_name, field, value, source_table, row_id, is_first AS from_first_row, raw_text
FROM distinct_figures
JOIN ranked_rows USING (source_table, row_id, country_name)
JOIN source_cells USING (source_table, row_id, field)
WHERE value IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY country_name, field ORDER BY turn) = 1
