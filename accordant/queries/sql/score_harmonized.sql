WITH counts AS (
    SELECT count(*) AS row_count,
        6 * count(*) - count(iso_alpha2) - count(iso_alpha3) - count(gdp) - count(population) - count(year)
            - count(life_expectancy) AS missing_cells,
        (SELECT count(*) FROM extract_numbers WHERE outcome = 'CONVERSION_ERROR') AS conversion_errors,
        (SELECT count(*) FROM extract_numbers WHERE outcome = 'RANGE_VIOLATION') AS range_violations
    FROM harmonize_sources
)
SELECT *,
    round_even(2500 * missing_cells / nullif(7 * row_count, 0), 0) / 100 AS missing_points,
    round_even(1500 * least(conversion_errors, row_count) / nullif(row_count, 0), 0) / 100 AS conversion_points,
    round_even(1500 * least(range_violations, row_count) / nullif(row_count, 0), 0) / 100 AS range_points,
    coalesce(round(100 - missing_points - conversion_points - range_points, 2), 0) AS score
FROM counts
