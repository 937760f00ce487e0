-- The editions that the specification admits, and whether their entities and retired ids can be read.
WITH editions AS (
    SELECT snapshot, edition FROM snapshot_entity UNION SELECT snapshot, edition FROM snapshot_old_entity
),
bad_entities AS (SELECT DISTINCT snapshot, edition, true AS bad FROM {{conform_to_schema}} WHERE NOT accepted),
bad_retired AS (
    SELECT DISTINCT snapshot, edition, true AS bad FROM {{retired_ids}}
    WHERE old_id IS NULL OR (entity <> '' AND new_id IS NULL)
)
SELECT snapshot, edition, bad_entities.bad IS NULL AS entities_load, bad_retired.bad IS NULL AS retired_load
FROM editions
LEFT JOIN bad_entities USING (snapshot, edition)
LEFT JOIN bad_retired USING (snapshot, edition)
WHERE snapshot <> 'entity' AND snapshot IN (SELECT dataset FROM spec_dataset WHERE collection <> '')
