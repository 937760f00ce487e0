-- The served entity table without the columns that depend on geometry repair.
WITH loaded AS (
    SELECT snapshot, max(edition) AS edition FROM {{checked_editions}} WHERE entities_load GROUP BY snapshot
)
SELECT dataset, entity, edition, try_cast(organisation_entity AS BIGINT) AS organisation_entity,
       nullif(COLUMNS(* EXCLUDE (dataset, entity, edition, organisation_entity, snapshot, geometry)), '')
FROM snapshot_entity JOIN loaded USING (snapshot, edition)
WHERE dataset = snapshot
