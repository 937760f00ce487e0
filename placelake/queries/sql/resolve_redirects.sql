WITH RECURSIVE links AS (
    SELECT old_id, min(new_id) FILTER (status = '301') AS successor
    FROM {{retired_ids}} WHERE is_current AND old_id IS NOT NULL GROUP BY old_id
),
walk AS (
    SELECT old_id AS origin, old_id AS reached, [old_id] AS seen FROM links
    UNION ALL
    SELECT origin, successor, list_append(seen, successor)
    FROM walk JOIN links ON old_id = reached WHERE NOT list_contains(seen, successor)
),
ends AS (
    SELECT origin, reached, len(seen)::INT - 1 AS hops, old_id IS NOT NULL AS gone
    FROM walk LEFT JOIN links ON old_id = reached WHERE successor IS NULL
)
SELECT old_id AS old_entity, reached AS final_entity, hops,
       CASE WHEN reached IS NULL THEN 'cycle' WHEN gone THEN 'gone'
            WHEN reached IN (SELECT entity FROM {{current_rows}}) THEN 'live' ELSE 'unknown' END AS outcome
FROM links LEFT JOIN ends ON origin = old_id
