WITH held AS (
    SELECT dataset, count(*) AS entities, count(*) FILTER (geometry <> '') AS with_geometry,
           count(DISTINCT nullif(organisation_entity, '')) AS supplying_organisations
    FROM {{current_rows}} GROUP BY dataset
)
SELECT d.dataset, d.name, d.collection, d.themes,
       nullif(t.name, '') AS typology_name, nullif(l.text, '') AS licence_text,
       coalesce(expected_publisher_count, 0) AS expected_publisher_count,
       coalesce(publisher_count, 0) AS publisher_count, last_updated, last_collection_attempt,
       coalesce(entities, 0) AS entities, coalesce(with_geometry, 0) AS with_geometry,
       coalesce(supplying_organisations, 0) AS supplying_organisations
FROM {{dataset_catalogue}} d
LEFT JOIN cat_register t ON t.register_name = 'typology' AND t.code = d.typology
LEFT JOIN cat_register l ON l.register_name = 'licence' AND l.code = d.licence_id
LEFT JOIN {{dataset_publication}} p ON p.dataset_publication = d.dataset
LEFT JOIN {{dataset_collection}} c ON coalesce(c.dataset_collection, '') = d.dataset
LEFT JOIN held ON held.dataset = d.dataset
