SELECT * FROM (
    SELECT source_table, row_id, country_name,
        list_filter([
            if(country_name = '', 'NO_LABEL', NULL),
            if(country_name != '' AND NOT resolved, 'UNRESOLVED_LABEL', NULL),
            if(conversion_errors > 0, 'CONVERSION_ERROR', NULL),
            if(range_violations > 0, 'RANGE_VIOLATION', NULL),
            if(year_text IS NOT NULL AND year IS NULL, 'UNREADABLE_YEAR', NULL),
            if(year NOT BETWEEN 1900 AND 2100, 'YEAR_OUT_OF_RANGE', NULL)
        ], lambda reason: reason IS NOT NULL) AS reasons,
        (conversion_errors + range_violations)::INT AS rejected_cells
    FROM cleaned_rows
) WHERE len(reasons) > 0
