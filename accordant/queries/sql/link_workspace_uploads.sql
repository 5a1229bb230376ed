WITH numbered AS (
    SELECT workspace_id, source_id,
        row_number() OVER (PARTITION BY workspace_id ORDER BY created_at, source_id) - 1 AS place
    FROM uploads SEMI JOIN workspaces USING (workspace_id)
)
SELECT workspace_id, source_id, is_included, sort_order, false AS inserted FROM workspace_sources
UNION ALL
SELECT workspace_id, source_id, true, place::INT, true
FROM numbered ANTI JOIN workspace_sources USING (workspace_id, source_id)
