WITH files AS (
    SELECT workspace_id, source_id, row_number() OVER (ORDER BY readable_files.created_at, source_id) AS priority
    FROM workspaces JOIN workspace_sources USING (workspace_id) JOIN readable_files USING (source_id, owner_id)
    WHERE is_included
), ranked AS (
    SELECT *,
        row_index = min(row_index) OVER (PARTITION BY priority, country_name) AS is_first,
        (NOT is_first, if(is_first, priority, -priority), row_index) AS turn
    FROM files JOIN clean_uploads USING (source_id) WHERE country_name IS NOT NULL
)
SELECT workspace_id, nullif(country_name, 'NAN') AS country_name,
    arg_min(COLUMNS(['iso_alpha2', 'iso_alpha3', 'gdp', 'population', 'year', 'life_expectancy']), turn),
    count(DISTINCT source_id) AS file_count
FROM ranked GROUP BY 1, 2
