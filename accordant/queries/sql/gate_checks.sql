-- The 19 checks of each dataset, also of a run, a job or an upload without any rows.
WITH wanted AS (
    SELECT *,
        unnest(['COUNTRY_NAME', 'ISO_ALPHA2', 'ISO_ALPHA3', 'GDP', 'POPULATION', 'YEAR', 'LIFE_EXPECTANCY']) AS code,
        unnest([NULL, NULL, NULL, 0, 0, 1900, 0]) AS low,
        unnest([NULL, NULL, NULL, NULL, NULL, 2100, 120]) AS high
    FROM (
        SELECT kind, id FROM gated_cells UNION SELECT 'run', ''
        UNION SELECT 'job', job_id FROM runnable_job_files UNION SELECT 'upload', source_id FROM cleaned_upload_rows
    )
), measures AS (
    SELECT kind, id, code, low, count(gated_cells.code) AS size,
        size - count(text) - count(number) AS gaps,
        if(size = 0, 100, round_even(10000 * gaps / size, 0) / 100) AS percent,
        size - count(DISTINCT text) - least(gaps, 1) AS repeats,
        count(*) FILTER (number < low OR number > high) AS outside
    FROM wanted LEFT JOIN gated_cells USING (kind, id, code)
    GROUP BY kind, id, code, low
)
SELECT kind, id,
    unnest(['NON_EMPTY', 'REQUIRED_COLUMNS', 'COUNTRY_KEY', 'NO_DUPLICATES']) AS check_code,
    unnest([size > 0, true, size > 0 AND gaps * 100 <= 10 * size, repeats * 100 <= 5 * size]) AS passed,
    unnest([size, NULL, percent, repeats]) AS actual
FROM measures WHERE code = 'COUNTRY_NAME'
UNION ALL SELECT kind, id, 'MISSING_' || code, size > 0 AND gaps * 100 <= 30 * size, percent FROM measures
UNION ALL SELECT kind, id, 'DTYPE_' || code, true, NULL FROM measures WHERE low IS NOT NULL
UNION ALL SELECT kind, id, 'RANGE_' || code, outside = 0, outside FROM measures WHERE low IS NOT NULL
