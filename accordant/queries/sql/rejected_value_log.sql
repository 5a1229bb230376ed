WITH gapless AS (
    SELECT country_name, field, priority FROM distinct_figures GROUP BY ALL HAVING count(value) = count(*)
), offers AS (
    SELECT country_name, field, source_table, priority, value, min(row_id) AS first_row_id, count(*) AS row_count
    FROM distinct_figures GROUP BY ALL
)
SELECT country_name, field, offers.source_table, offers.value AS rejected_value, first_row_id, row_count,
    kept.value AS kept_value, kept.source_table AS kept_source,
    if(EXISTS (
        SELECT * FROM gapless
        WHERE (country_name, field) = (offers.country_name, offers.field) AND priority < offers.priority
    ), 'merge_source_priority', 'keep_first_non_null') AS policy
FROM offers JOIN value_provenance AS kept USING (country_name, field)
WHERE offers.value != kept.value
