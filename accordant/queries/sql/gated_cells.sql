-- The canonical cells of every kind of dataset that goes through the gate. A dataset is a kind and an id.
WITH datasets AS (
    SELECT 'run' AS kind, '' AS id, * FROM harmonize_sources
    UNION ALL BY NAME SELECT 'stored' AS kind, dataset_id::VARCHAR AS id, *, data_year AS year FROM stored_rows
    UNION ALL BY NAME SELECT 'job' AS kind, job_id::VARCHAR AS id, * FROM harmonize_job_sources
    UNION ALL BY NAME SELECT 'upload' AS kind, source_id::VARCHAR AS id, * FROM upload_datasets
    UNION ALL BY NAME SELECT 'provider' AS kind, provider AS id, * FROM provider_datasets
)
SELECT kind, id,
    unnest(['COUNTRY_NAME', 'ISO_ALPHA2', 'ISO_ALPHA3', 'GDP', 'POPULATION', 'YEAR', 'LIFE_EXPECTANCY']) AS code,
    unnest([country_name, iso_alpha2, iso_alpha3]) AS text,
    nullif(unnest([NULL, NULL, NULL, gdp, population, year, life_expectancy]), 'NaN') AS number
FROM datasets
