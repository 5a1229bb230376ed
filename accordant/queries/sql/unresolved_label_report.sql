WITH unresolved AS (
    SELECT *, count(*) OVER (PARTITION BY label) AS uses FROM cleaned_rows WHERE NOT resolved AND label_key != ''
)
SELECT label_key, count(*) AS row_count, count(DISTINCT label) AS spellings,
    count(DISTINCT source_table)::INT AS source_count, first(label ORDER BY uses DESC, label) AS top_spelling,
    rank() OVER (ORDER BY count(*) DESC) AS frequency_rank
FROM unresolved GROUP BY label_key
