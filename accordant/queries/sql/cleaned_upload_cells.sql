-- Every uploaded cell with its field, the number read from it, and the value that cleaning keeps.
SELECT *,
    CASE
        WHEN field = 'year' AND NOT is_numeric THEN year
        WHEN field = 'year' THEN if(try_cast(number AS INT) = number, number, NULL)
        WHEN field != 'country_name' THEN if(is_numeric, number, first_number)
    END AS reading,
    if(field != 'year' AND reading < 0 OR field = 'life_expectancy' AND reading > 120, NULL, reading) AS value
FROM upload_cells
JOIN map_upload_schemas USING (source_id, column_index, column_name)
LEFT JOIN text_readings USING (cell)
