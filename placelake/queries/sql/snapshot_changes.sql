WITH pairs AS (
    SELECT snapshot, edition, lag(edition) OVER (PARTITION BY snapshot ORDER BY edition) AS previous_edition
    FROM (SELECT DISTINCT snapshot, edition FROM snapshot_entity)
    QUALIFY previous_edition IS NOT NULL
),
cells AS (
    FROM (SELECT * EXCLUDE (dataset) FROM snapshot_entity WHERE dataset = snapshot)
    UNPIVOT INCLUDE NULLS (value FOR attribute IN (COLUMNS(* EXCLUDE (snapshot, edition, entity))))
),
later AS (
    SELECT pairs.*, entity, attribute, coalesce(value, '') AS new FROM pairs JOIN cells USING (snapshot, edition)
),
earlier AS (
    SELECT pairs.*, entity, attribute, coalesce(value, '') AS old
    FROM pairs JOIN cells ON cells.snapshot = pairs.snapshot AND cells.edition = pairs.previous_edition
)
SELECT snapshot AS dataset, edition, entity, previous_edition,
       CASE WHEN count(old) = 0 THEN 'added' WHEN count(new) = 0 THEN 'removed' ELSE 'changed' END AS change,
       string_agg(attribute, ',' ORDER BY attribute) FILTER (old <> new) AS changed_columns
FROM later FULL JOIN earlier USING (snapshot, edition, previous_edition, entity, attribute)
WHERE old IS DISTINCT FROM new
GROUP BY snapshot, edition, entity, previous_edition
