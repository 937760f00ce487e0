SELECT e.snapshot, e.edition, e.entity, nullif(e.dataset, '') AS claimed,
       CASE WHEN claimed IS NULL THEN 'missing'
            WHEN e.dataset IN (SELECT dataset FROM spec_dataset) THEN 'other_dataset'
            ELSE 'unknown' END AS reason,
       held.entity IS NOT NULL AS held_elsewhere
FROM snapshot_entity e
LEFT JOIN {{current_rows}} held ON held.dataset = nullif(e.dataset, '') AND held.entity = e.entity
WHERE e.snapshot <> 'entity' AND e.dataset IS DISTINCT FROM e.snapshot
