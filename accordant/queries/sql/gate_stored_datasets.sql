WITH scores AS (
    SELECT kind, id, (10000 - round_even(2500 * (count(*) - count(text) - count(number)) / count(*), 0)) / 100 AS score
    FROM gated_cells WHERE kind = 'stored' GROUP BY kind, id
)
SELECT id::BIGINT AS dataset_id, row_count, failed_checks, (19 - len(failed_checks))::INT AS checks_passed,
    validation_status, score
FROM gate_verdicts JOIN scores USING (kind, id)
