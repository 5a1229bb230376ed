WITH batch_rows AS (
    SELECT * FROM stored_rows WHERE job_id IS NULL
), steps AS (
    SELECT dataset_id, lag(dataset_id) OVER (ORDER BY max(saved_at), dataset_id) AS previous_dataset_id
    FROM batch_rows GROUP BY dataset_id QUALIFY previous_dataset_id IS NOT NULL
), countries AS (
    SELECT dataset_id AS id, country_name, iso_alpha2, iso_alpha3, data_year,
        if(isnan(gdp), NULL, gdp) AS gdp, if(isnan(population), NULL, population) AS population,
        if(isnan(life_expectancy), NULL, life_expectancy) AS life_expectancy
    FROM batch_rows WHERE country_name IS NOT NULL
    QUALIFY row_id = min(row_id) OVER (PARTITION BY dataset_id, country_name)
), compared AS (
    SELECT dataset_id, country_name, previous_dataset_id,
        CASE WHEN earlier.id IS NULL THEN 'added' WHEN later.id IS NULL THEN 'removed' ELSE 'changed' END AS outcome,
        list_filter([
            if(earlier.iso_alpha2 IS DISTINCT FROM later.iso_alpha2, 'iso_alpha2', NULL),
            if(earlier.iso_alpha3 IS DISTINCT FROM later.iso_alpha3, 'iso_alpha3', NULL),
            if(earlier.gdp IS DISTINCT FROM later.gdp, 'gdp', NULL),
            if(earlier.population IS DISTINCT FROM later.population, 'population', NULL),
            if(earlier.data_year IS DISTINCT FROM later.data_year, 'year', NULL),
            if(earlier.life_expectancy IS DISTINCT FROM later.life_expectancy, 'life_expectancy', NULL)
        ], lambda name: name IS NOT NULL AND earlier.id IS NOT NULL AND later.id IS NOT NULL) AS changed_fields
    FROM (SELECT * FROM steps JOIN countries ON id = previous_dataset_id) AS earlier
    FULL JOIN (SELECT * FROM steps JOIN countries ON id = dataset_id) AS later
        USING (dataset_id, previous_dataset_id, country_name)
)
SELECT * FROM compared WHERE outcome != 'changed' OR len(changed_fields) > 0
