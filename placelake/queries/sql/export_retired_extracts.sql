SELECT snapshot, edition, entity, old_entity,
       nullif(COLUMNS(['entry_date', 'start_date', 'end_date', 'status', 'notes']), ''),
       nullif(snapshot, '') AS dataset
FROM snapshot_old_entity
WHERE snapshot <> 'entity'
