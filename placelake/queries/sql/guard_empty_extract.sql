WITH events AS (
    SELECT DISTINCT event_id, source, edition, entity_extract, old_entity_extract
    FROM {{route_arrivals}} JOIN arrival_event USING (event_id) WHERE route = 'dataset'
),
extracts AS (
    SELECT event_id, 'entity' AS table_name, source, entity_extract AS state,
           (SELECT count(*) FROM snapshot_entity s WHERE snapshot = source AND s.edition = events.edition)
               AS source_rows
    FROM events
    UNION ALL
    SELECT event_id, 'old_entity', source, old_entity_extract,
           (SELECT count(*) FROM snapshot_old_entity s WHERE snapshot = source AND s.edition = events.edition)
    FROM events
)
SELECT event_id, table_name, source, source_rows,
       CASE state WHEN 'complete' THEN 'replace' WHEN 'header_only' THEN 'clear'
                  WHEN 'zero_bytes' THEN if(source_rows = 0, 'clear', 'keep') ELSE 'fail' END AS action
FROM extracts
