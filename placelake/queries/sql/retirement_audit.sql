WITH editions AS (
    SELECT snapshot, edition, lead(edition) OVER (PARTITION BY snapshot ORDER BY edition) AS next_edition
    FROM (SELECT snapshot, edition FROM snapshot_entity UNION SELECT snapshot, edition FROM snapshot_old_entity)
    QUALIFY next_edition IS NOT NULL
),
present AS (SELECT snapshot, edition, entity FROM snapshot_entity WHERE dataset = snapshot),
retired AS (SELECT snapshot, edition, old_id AS entity FROM {{retired_ids}} WHERE old_id IS NOT NULL)
SELECT snapshot AS dataset, edition, entity, 'retired_but_present' AS finding
FROM (FROM present INTERSECT FROM retired)
UNION ALL
SELECT *, 'vanished' FROM (
    SELECT snapshot, next_edition, entity FROM present JOIN editions USING (snapshot, edition)
    EXCEPT FROM present EXCEPT FROM retired
)
UNION ALL
SELECT *, 'unretired' FROM (
    SELECT snapshot, next_edition, entity FROM retired JOIN editions USING (snapshot, edition) EXCEPT FROM retired
)
