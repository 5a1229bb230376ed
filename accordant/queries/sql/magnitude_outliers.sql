WITH cells AS (
    SELECT source_table, row_id, country_name, field, value, floor(log10(nullif(value, 0)))::INT AS magnitude
    FROM extract_numbers JOIN resolve_countries USING (source_table, row_id)
    WHERE resolved AND value > 0 AND isfinite(value)
)
SELECT * EXCLUDE (magnitude), magnitude - quantile_disc(magnitude, 0.5) OVER figure AS powers_off
FROM cells
WINDOW figure AS (PARTITION BY country_name, field)
QUALIFY count(*) OVER figure >= 3 AND abs(powers_off) >= 2
