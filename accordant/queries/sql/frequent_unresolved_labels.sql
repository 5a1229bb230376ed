SELECT label_key, row_count AS row_estimate, sum(row_count) OVER ()::BIGINT AS unresolved_rows
FROM unresolved_label_report QUALIFY row_count * 100 > unresolved_rows
