SELECT country_name, year, field, count(*) AS report_count, min(value) AS min_value, max(value) AS max_value,
    arg_min(value, row_id) AS selected_value, arg_min(provider, row_id) AS selected_provider
FROM cleaned_bulletins JOIN extract_numbers USING (source_table, row_id)
WHERE resolved AND year IS NOT NULL AND outcome = 'OK'
GROUP BY ALL HAVING count(DISTINCT value) > 1
