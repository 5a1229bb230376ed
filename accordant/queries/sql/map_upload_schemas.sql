WITH fallbacks AS (
    SELECT source_id, arg_max(column_index, (unique_count - least(missing_count, 1), -column_index)) AS fallback
    FROM profile_upload_columns JOIN infer_column_types USING (source_id, column_index)
    WHERE data_type = 'text' OR (unique_count - least(missing_count, 1)) * 100 >= 80 * (non_null_count + missing_count)
    GROUP BY ALL
), claims AS (
    SELECT source_id, coalesce(column_index, if(field = 'country_name', fallback, NULL)) AS column_index,
        arg_max(field, strength) AS field, arg_max(match_kind = 'none', strength) AS by_fallback
    FROM detect_column_roles JOIN role_headers USING (field) LEFT JOIN fallbacks USING (source_id)
    GROUP BY 1, 2
)
SELECT source_id, column_index, column_name, field, coalesce(by_fallback, false) AS by_fallback
FROM infer_column_types LEFT JOIN claims USING (source_id, column_index)
