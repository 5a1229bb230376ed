SELECT workspaces.workspace_id,
    count(source_id) OVER (PARTITION BY workspaces.workspace_id ORDER BY sort_order, source_id) AS link_number,
    owner_id, workspace_name, source_id, is_included,
    if(source_id IS NULL, NULL, coalesce(file_name, 'deleted source')) AS source_name, uploads.created_at AS uploaded_at
FROM workspaces LEFT JOIN workspace_sources USING (workspace_id) LEFT JOIN uploads USING (source_id, owner_id)
