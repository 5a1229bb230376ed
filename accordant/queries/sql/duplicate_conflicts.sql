WITH rivals AS (
    SELECT source_table, country_name, field, value, min(row_id) AS first_row_id, count(*) AS row_count
    FROM distinct_figures WHERE value IS NOT NULL GROUP BY ALL
)
SELECT source_table, country_name, field, row_number() OVER (figure ORDER BY first_row_id) AS value_number,
    value, first_row_id, row_count, value_number = 1 AS selected
FROM rivals
WINDOW figure AS (PARTITION BY source_table, country_name, field)
QUALIFY count(*) OVER figure > 1
