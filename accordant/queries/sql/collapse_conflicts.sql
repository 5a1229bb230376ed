WITH figures AS (
    SELECT country_name, field, count(DISTINCT coalesce(kept, offered)) AS distinct_values,
        min(coalesce(kept, offered)) AS min_value, max(coalesce(kept, offered)) AS max_value
    FROM merge_meetings WHERE joining_source = 'bulletin_rows' GROUP BY ALL
)
SELECT figures.*, value AS selected_value
FROM figures JOIN value_provenance USING (country_name, field)
WHERE distinct_values > 1
