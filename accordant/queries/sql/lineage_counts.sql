SELECT source_table, field, kind, count(*) AS event_count, min(row_id) AS first_row_id,
    count(*) / max(source_rows) AS row_share
FROM lineage_events
JOIN (SELECT source_table, count(*) AS source_rows FROM cleaned_rows GROUP BY ALL) USING (source_table)
GROUP BY ALL
