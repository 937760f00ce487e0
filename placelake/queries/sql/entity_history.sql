WITH ranked AS (
    SELECT *, dense_rank() OVER (PARTITION BY snapshot ORDER BY edition) AS position,
           edition = max(edition) OVER (PARTITION BY snapshot) AS is_highest
    FROM snapshot_entity
),
own AS (
    SELECT dataset, entity, edition, position, is_highest,
           nullif(COLUMNS(* EXCLUDE (dataset, entity, snapshot, edition, position, is_highest)), '')
    FROM ranked WHERE dataset = snapshot
),
islands AS (
    SELECT * EXCLUDE (position),
           position - row_number() OVER (
               PARTITION BY dataset, entity, name, entry_date, start_date, end_date, json, organisation_entity,
                            prefix, reference, typology, geojson, geometry, point, quality
               ORDER BY edition) AS island
    FROM own
),
versions AS (
    SELECT min(edition) AS first_edition, max(edition) AS last_edition, bool_or(is_highest) AS is_current,
           * EXCLUDE (edition, is_highest)
    FROM islands GROUP BY ALL
)
SELECT dataset, entity, row_number() OVER (PARTITION BY dataset, entity ORDER BY first_edition)::INT AS version_no,
       * EXCLUDE (dataset, entity, island)
FROM versions
