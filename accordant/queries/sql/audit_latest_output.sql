SELECT id::BIGINT AS dataset_id, check_code, passed, actual, validation_status
FROM gate_checks JOIN gate_verdicts USING (kind, id)
WHERE kind = 'stored' AND id = (SELECT arg_max(dataset_id, (saved_at, dataset_id))::VARCHAR FROM stored_rows)
