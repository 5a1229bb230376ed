-- The data columns of the three sources, with each source's priority and each column's field.
SELECT * FROM (VALUES
    ('economy_rows', 0, 'country', 'country_name'),
    ('economy_rows', 0, 'gdp_2023', 'gdp'),
    ('economy_rows', 0, 'population', 'population'),
    ('economy_rows', 0, 'footnote', NULL),
    ('health_rows', 1, 'nation', 'country_name'),
    ('health_rows', 1, 'year_reported', 'year'),
    ('health_rows', 1, 'population_millions', 'population'),
    ('health_rows', 1, 'life_expectancy', 'life_expectancy'),
    ('health_rows', 1, 'footnote', NULL),
    ('bulletin_rows', 2, 'countryname', 'country_name'),
    ('bulletin_rows', 2, 'report_year', 'year'),
    ('bulletin_rows', 2, 'gdp_usd', 'gdp'),
    ('bulletin_rows', 2, 'pop', 'population'),
    ('bulletin_rows', 2, 'le', 'life_expectancy'),
    ('bulletin_rows', 2, 'footnote', NULL)
) AS listed(source_table, priority, column_name, field)
