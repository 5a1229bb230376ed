SELECT kind, id, (max(actual) FILTER (check_code = 'NON_EMPTY'))::BIGINT AS row_count,
    coalesce(list(check_code ORDER BY check_code) FILTER (NOT passed), []) AS failed_checks,
    if(bool_and(passed), 'PASS', 'FAIL') AS validation_status
FROM gate_checks GROUP BY kind, id
