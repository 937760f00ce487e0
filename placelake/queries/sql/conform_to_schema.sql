WITH judged AS (
    SELECT snapshot, edition, entity, organisation_id AS organisation_entity,
           nullif(concat_ws(',',
               CASE WHEN geometry <> '' AND NOT geometry_readable THEN 'geometry' END,
               CASE WHEN e.organisation_entity <> '' AND organisation_id IS NULL THEN 'organisation_entity' END
           ), '') AS bad_columns
    FROM {{readable_entities}} e
)
SELECT *, bad_columns IS NULL AS accepted,
       bool_and(bad_columns IS NULL) OVER (PARTITION BY snapshot, edition) AS edition_accepted
FROM judged
