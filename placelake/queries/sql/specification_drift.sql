WITH names AS (
    SELECT dataset FROM spec_dataset UNION SELECT dataset FROM cat_dataset UNION SELECT snapshot FROM snapshot_entity
)
SELECT dataset, nullif(s.collection, '') AS spec_collection, nullif(c.collection, '') AS catalogue_collection,
       spec_collection IS NOT NULL AND dataset <> 'entity' AS loads_entities,
       coalesce(len(themes), 0) > 0 AS listed,
       listed AND catalogue_collection IS NOT NULL AS syncs_facts,
       loads_entities <> syncs_facts OR coalesce(spec_collection <> catalogue_collection, false) AS drift,
       coalesce(held, 0) AS entities
FROM names
LEFT JOIN spec_dataset s USING (dataset)
LEFT JOIN cat_dataset c USING (dataset)
LEFT JOIN (SELECT dataset, count(*) AS held FROM {{current_rows}} GROUP BY dataset) USING (dataset)
