WITH days AS (
    SELECT provider, make_timestamp(epoch_us(coalesce(published_at, received_at)))::DATE AS report_day,
        count(*) AS row_count,
        count(*) FILTER (epoch_us(received_at) - epoch_us(published_at) > 86400000000) AS late_rows,
        count(*) FILTER (NOT resolved) AS unresolved_rows,
        sum(COLUMNS(['missing_cells', 'conversion_errors', 'range_violations']))::BIGINT
    FROM cleaned_bulletins GROUP BY 1, 2
)
SELECT *,
    unresolved_rows * 10 > row_count OR (missing_cells + conversion_errors + range_violations) * 10 > 9 * row_count
        AS alert
FROM days
