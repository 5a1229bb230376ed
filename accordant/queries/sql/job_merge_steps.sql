-- Each job's outer join, built file by file: the rows that exist just before the file at `priority` joins.
WITH RECURSIVE file_rows AS (
    SELECT * FROM loadable_job_files JOIN clean_uploads USING (source_id) WHERE country_name IS NOT NULL
), steps AS (
    SELECT DISTINCT job_id, country_name, files, 0 AS priority, []::BIGINT[] AS used,
        NULL::VARCHAR AS iso_alpha2, NULL::VARCHAR AS iso_alpha3, NULL::DOUBLE AS gdp, NULL::DOUBLE AS population,
        NULL::INT AS year, NULL::DOUBLE AS life_expectancy, false AS has_conflict
    FROM file_rows
    UNION ALL
    SELECT job_id, country_name, kept.files, priority + 1, list_append(used, coalesce(row_index, -1)),
        coalesce(kept.iso_alpha2, next.iso_alpha2), coalesce(kept.iso_alpha3, next.iso_alpha3),
        coalesce(kept.gdp, next.gdp), coalesce(kept.population, next.population), coalesce(kept.year, next.year),
        coalesce(kept.life_expectancy, next.life_expectancy),
        (has_conflict OR kept.gdp != next.gdp OR kept.population != next.population OR kept.year != next.year
            OR kept.life_expectancy != next.life_expectancy) IS TRUE
    FROM steps AS kept LEFT JOIN file_rows AS next USING (job_id, country_name, priority)
    WHERE priority < kept.files
)
SELECT * FROM steps
