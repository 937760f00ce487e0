WITH actions AS (
    SELECT event_id, bool_or(action = 'fail') AS incomplete, any_value(action) FILTER (table_name = 'entity') AS action
    FROM {{guard_empty_extract}} GROUP BY event_id
),
own AS (SELECT snapshot, edition, count(*) AS own_rows FROM snapshot_entity WHERE dataset = snapshot GROUP BY ALL)
SELECT DISTINCT event_id, source, route,
       CASE WHEN route <> 'dataset' THEN route WHEN incomplete THEN 'failed'
            WHEN action = 'clear' THEN 'cleared' WHEN action = 'keep' THEN 'kept'
            WHEN NOT entities_load THEN 'failed' ELSE 'replaced' END AS outcome,
       CASE outcome WHEN 'replaced' THEN coalesce(own_rows, 0) WHEN 'cleared' THEN 0 END AS rows_loaded
FROM {{route_arrivals}}
JOIN arrival_event e USING (event_id)
LEFT JOIN actions USING (event_id)
LEFT JOIN {{checked_editions}} c ON c.snapshot = source AND c.edition = e.edition
LEFT JOIN own ON own.snapshot = source AND own.edition = e.edition
