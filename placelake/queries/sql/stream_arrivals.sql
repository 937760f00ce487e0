WITH last_changes AS (
    SELECT table_name, g.source AS snapshot, e.edition, action
    FROM {{guard_empty_extract}} g
    JOIN {{run_arrivals}} USING (event_id)
    JOIN arrival_event e USING (event_id)
    LEFT JOIN {{checked_editions}} c ON c.snapshot = g.source AND c.edition = e.edition
    WHERE outcome <> 'failed' AND action <> 'keep'
      AND (table_name = 'entity' OR action = 'clear' OR retired_load IS NOT false)
    QUALIFY row_number() OVER (PARTITION BY table_name, g.source ORDER BY event_time DESC, event_id DESC) = 1
),
ids AS (
    SELECT 'entity' AS table_name, snapshot, edition, entity AS id FROM snapshot_entity WHERE dataset = snapshot
    UNION ALL
    SELECT 'old_entity', snapshot, edition, old_id FROM {{retired_ids}}
)
SELECT table_name, snapshot AS dataset, id, edition
FROM ids JOIN last_changes USING (table_name, snapshot, edition)
WHERE action = 'replace'
