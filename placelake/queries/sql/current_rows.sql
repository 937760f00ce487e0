-- The rows of each snapshot's highest edition that claim its own dataset.
SELECT *
FROM (SELECT * FROM snapshot_entity QUALIFY edition = max(edition) OVER (PARTITION BY snapshot))
WHERE dataset = snapshot
