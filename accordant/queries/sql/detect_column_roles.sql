WITH candidates AS (
    SELECT field, unnest(names) AS name, generate_subscripts(names, 1) AS place FROM role_headers
), trials AS (
    SELECT source_id, field, place, column_index, column_name,
        CASE
            WHEN name = regexp_replace(lower(column_name), '^[\pZ\s]+|[\pZ\s]+$', '', 'g') THEN 'exact'
            WHEN contains(replace(lower(column_name), '_', ' '), replace(name, '_', ' ')) THEN 'loose'
            ELSE 'none'
        END AS match_kind
    FROM (SELECT *, unnest((SELECT list(candidates) FROM candidates), recursive := true) FROM infer_column_types)
)
SELECT source_id, field, match_kind, if(match_kind = 'none', NULL, column_index) AS column_index,
    if(match_kind = 'none', NULL, column_name) AS column_name
FROM trials
QUALIFY row_number() OVER (PARTITION BY source_id, field ORDER BY match_kind, place, trials.column_index) = 1
