SELECT snapshot, entity, dataset
FROM (SELECT * FROM snapshot_entity QUALIFY edition = max(edition) OVER (PARTITION BY snapshot))
WHERE dataset <> '' AND dataset NOT IN (SELECT dataset FROM spec_dataset WHERE collection <> '')
