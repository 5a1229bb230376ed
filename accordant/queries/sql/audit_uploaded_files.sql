WITH canonical(column_name, low, high) AS (
    VALUES ('country_name', NULL, NULL), ('iso_alpha2', NULL, NULL), ('iso_alpha3', NULL, NULL),
        ('gdp', 0, NULL), ('population', 0, NULL), ('year', 1900, 2100), ('life_expectancy', 0, 120)
), present AS (
    SELECT source_id, upper(column_name) AS code, column_index, is_numeric, low, count(*) AS size,
        count(*) - count(cell) AS gaps, count(DISTINCT [cell]) AS names,
        count(*) FILTER (number < low OR number > high) AS outside
    FROM upload_cells JOIN canonical USING (column_name)
    GROUP BY 1, 2, 3, 4, 5
    QUALIFY column_index = min(column_index) OVER (PARTITION BY source_id, code)
), checks AS (
    SELECT source_id, unnest(['NON_EMPTY', 'REQUIRED_COLUMNS', 'COUNTRY_KEY']) AS check_code,
        unnest([true, count(code) = 7, count(*) FILTER (code = 'COUNTRY_NAME' AND gaps * 10 <= size) = 1]) AS passed
    FROM readable_files LEFT JOIN present USING (source_id) GROUP BY source_id
    UNION ALL SELECT source_id, 'NO_DUPLICATES', (size - names) * 20 <= size FROM present WHERE code = 'COUNTRY_NAME'
    UNION ALL SELECT source_id, 'MISSING_' || code, gaps * 100 <= 30 * size FROM present
    UNION ALL SELECT source_id, 'DTYPE_' || code, is_numeric FROM present WHERE low IS NOT NULL
    UNION ALL SELECT source_id, 'RANGE_' || code, outside = 0 FROM present WHERE low IS NOT NULL
)
SELECT *, if(bool_and(passed) OVER (PARTITION BY source_id), 'PASS', 'FAIL') AS validation_status FROM checks
