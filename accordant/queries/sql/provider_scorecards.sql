WITH raw AS (
    SELECT row_id, count(*) FILTER (is_missing) AS blanks, count(cell) - count(plain_number) AS texts
    FROM source_cells WHERE source_table = 'bulletin_rows' GROUP BY row_id
), bulletins AS (
    SELECT *, count(*) OVER (PARTITION BY provider, label) AS repeats FROM cleaned_bulletins JOIN raw USING (row_id)
), inputs AS (
    SELECT provider, count(*) AS input_rows,
        sum(conversion_errors)::BIGINT AS conversion_errors, sum(range_violations)::BIGINT AS range_violations,
        (10000 - round_even(2500 * sum(blanks) / (6 * count(*)), 0)
            - round_even(1000 * count(*) FILTER (repeats > 1) / count(*), 0)
            - if(count(label) = 0, 2000, round_even(2000 * count(label) FILTER (NOT resolved) / count(label), 0))
            - round_even(1500 * least(sum(texts), count(*)) / count(*), 0)) / 100 AS quality_before
    FROM bulletins GROUP BY provider
), outputs AS (
    SELECT id AS provider, row_count AS size, validation_status, count(*) - count(text) - count(number) AS gaps
    FROM gated_cells JOIN gate_verdicts USING (kind, id) WHERE kind = 'provider' AND code != 'COUNTRY_NAME' GROUP BY ALL
)
SELECT provider, input_rows, size AS output_rows, conversion_errors, range_violations, quality_before,
    (10000 - round_even(2500 * gaps / (7 * size), 0) - round_even(1500 * least(conversion_errors, size) / size, 0)
        - round_even(1500 * least(range_violations, size) / size, 0)) / 100 AS quality_after,
    validation_status
FROM inputs JOIN outputs USING (provider)
