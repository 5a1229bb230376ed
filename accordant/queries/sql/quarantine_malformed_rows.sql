SELECT source_id, record_number, len(header)::INT AS header_fields, len(cells)::INT AS record_fields,
    if(is_kept, 'padded', 'dropped') AS outcome, cells
FROM upload_records WHERE len(cells) != len(header)
