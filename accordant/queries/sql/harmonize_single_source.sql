-- Cleaning and merging leave only the gaps and the range of the year to fail the gate.
WITH dataset AS (
    SELECT * EXCLUDE (row_count, first_row_id) REPLACE (nullif(country_name, 'NAN') AS country_name)
    FROM stream_harmonize_upsert
), gate AS (
    SELECT count(country_name) * 100 >= 90 * count(*)
        AND least(count(iso_alpha2), count(iso_alpha3), count(gdp), count(population), count(year),
            count(life_expectancy)) * 100 >= 70 * count(*)
        AND bool_and(year BETWEEN 1900 AND 2100) AS passed
    FROM dataset
)
SELECT *, if((SELECT passed FROM gate), 'completed', 'failed') AS run_status FROM dataset
