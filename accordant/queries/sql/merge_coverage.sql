SELECT country_name,
    count(*) FILTER (source_table = 'economy_rows') AS economy_count,
    count(*) FILTER (source_table = 'health_rows') AS health_count,
    count(*) FILTER (source_table = 'bulletin_rows') AS bulletin_count,
    count(DISTINCT source_table)::INT AS source_count,
    (greatest(economy_count, 1)::HUGEINT * greatest(health_count, 1) * greatest(bulletin_count, 1))::DECIMAL(38, 0)
        AS merged_rows,
    merged_rows - 1 AS rows_removed
FROM clean_sources GROUP BY country_name
