WITH loaded AS (
    SELECT snapshot, max(edition) AS edition FROM {{checked_editions}}
    WHERE entities_load AND retired_load GROUP BY snapshot
)
SELECT snapshot AS dataset, old_id AS old_entity, new_id AS entity, edition,
       nullif(COLUMNS(['entry_date', 'start_date', 'end_date', 'status', 'notes']), '')
FROM {{retired_ids}} JOIN loaded USING (snapshot, edition)
