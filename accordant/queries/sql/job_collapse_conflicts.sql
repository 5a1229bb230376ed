-- Each figure's outer join is followed file by file. Of the combinations that hold a value, the first is enough.
WITH RECURSIVE cells AS (
    SELECT job_id, policy, priority, row_index, country_name,
        unnest(['gdp', 'population', 'year', 'life_expectancy']) AS field,
        unnest([gdp, population, year, life_expectancy]) AS value
    FROM imputed_job_rows WHERE country_name IS NOT NULL
), steps AS (
    SELECT job_id, policy, country_name, field, max(priority) + 1 AS files, 0 AS priority,
        NULL::DOUBLE AS value, []::BIGINT[] AS used
    FROM cells GROUP BY job_id, policy, country_name, field
    UNION ALL
    SELECT job_id, policy, country_name, field, files, priority + 1, coalesce(kept.value, next.value),
        min(list_append(used, coalesce(row_index, -1)))
    FROM steps AS kept LEFT JOIN cells AS next USING (job_id, policy, country_name, field, priority)
    WHERE priority < files GROUP BY ALL
), merged AS (
    SELECT *, first_value(value) OVER (PARTITION BY job_id, country_name, field ORDER BY used) AS first_row_value
    FROM steps WHERE priority = files
)
SELECT job_id, country_name, field, row_number() OVER (figure ORDER BY used) AS value_number, value, policy,
    if(policy = 'keep_first_row', first_row_value, arg_min(value, used) OVER figure) AS selected_value
FROM merged WHERE value IS NOT NULL
WINDOW figure AS (PARTITION BY job_id, country_name, field)
QUALIFY count(*) OVER figure > 1
