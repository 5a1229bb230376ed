SELECT source_table, row_id, label_key, coalesce(country_name, '') AS country_name, iso_alpha2, iso_alpha3,
    coalesce(resolved, false) AS resolved
FROM source_cells LEFT JOIN text_readings USING (cell)
WHERE field = 'country_name'
