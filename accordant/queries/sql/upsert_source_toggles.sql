WITH winners AS (
    SELECT workspace_id, source_id, arg_max(coalesce(is_included, true), (sent_at, toggle_id)) AS wanted
    FROM source_toggles SEMI JOIN workspaces USING (workspace_id, owner_id) SEMI JOIN uploads USING (source_id)
    GROUP BY ALL
)
SELECT workspace_id, source_id, coalesce(wanted, link.is_included) AS is_included,
    coalesce(sort_order, 0) AS sort_order,
    CASE WHEN link.is_included IS NULL THEN 'inserted' WHEN link.is_included != wanted THEN 'updated'
        ELSE 'unchanged' END AS outcome
FROM workspace_sources AS link FULL JOIN winners USING (workspace_id, source_id)
