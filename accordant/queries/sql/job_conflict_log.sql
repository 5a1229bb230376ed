WITH meetings AS (
    SELECT job_id, source_id, country_name,
        unnest(['gdp', 'population', 'year', 'life_expectancy']) AS field,
        unnest([kept.gdp, kept.population, kept.year, kept.life_expectancy]) AS kept_value,
        unnest([next.gdp, next.population, next.year, next.life_expectancy]) AS rejected_value
    FROM job_merge_steps AS kept
    JOIN loadable_job_files USING (job_id, priority)
    JOIN clean_uploads AS next USING (source_id, country_name)
)
SELECT *, count(*)::DECIMAL(38, 0) AS conflicts FROM meetings WHERE kept_value != rejected_value GROUP BY ALL
