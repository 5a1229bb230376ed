-- Every data cell of the three sources: as written, and with missing values as null.
WITH packed AS (
    SELECT 'economy_rows' AS source_table, row_id,
        ['country', 'gdp_2023', 'population', 'footnote'] AS names,
        [country, NULL, NULL, footnote] AS texts, [NULL, gdp_2023, population, NULL] AS numbers
    FROM economy_rows
    UNION ALL
    SELECT 'health_rows', row_id, ['nation', 'year_reported', 'population_millions', 'life_expectancy', 'footnote'],
        [nation, year_reported, population_millions, life_expectancy, footnote], []
    FROM health_rows
    UNION ALL
    SELECT 'bulletin_rows', row_id, ['countryname', 'report_year', 'gdp_usd', 'pop', 'le', 'footnote'],
        [countryname, report_year, gdp_usd, pop, le, footnote], []
    FROM bulletin_rows
), written AS (
    SELECT source_table, row_id, unnest(names) AS column_name, unnest(texts) AS raw_text, unnest(numbers) AS raw_number
    FROM packed
), present AS (
    SELECT *,
        if(raw_text IN (SELECT marker FROM missing_markers), NULL, raw_text) AS cell,
        if(isnan(raw_number), NULL, raw_number) AS number
    FROM written JOIN source_columns USING (source_table, column_name)
)
SELECT *,
    cell IS NULL AND number IS NULL AS is_missing,
    if(regexp_full_match(cell, ' *[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)? *'), cell::DOUBLE, number) AS plain_number
FROM present
