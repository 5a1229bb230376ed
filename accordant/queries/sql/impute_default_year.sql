SELECT source_table, row_id, coalesce(year, 2023) AS year, extract_years.year IS NULL AS imputed FROM extract_years
