SELECT check_code, passed, actual, validation_status
FROM gate_checks JOIN gate_verdicts USING (kind, id)
WHERE kind = 'run'
