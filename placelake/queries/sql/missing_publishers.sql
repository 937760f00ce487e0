WITH matches AS (
    SELECT * FROM cat_source_dataset JOIN cat_source USING (source)
    WHERE dataset IS NOT NULL AND organisation IS NOT NULL
),
missing AS (
    SELECT dataset, organisation, count(DISTINCT source) AS sources
    FROM matches GROUP BY ALL HAVING count(nullif(endpoint, '')) = 0
)
SELECT dataset, organisation, nullif(name, '') AS name, nullif(region, '') AS region, sources,
       (SELECT count(DISTINCT m.dataset) FROM matches m
        WHERE m.organisation = missing.organisation AND m.endpoint <> '') AS other_datasets
FROM missing LEFT JOIN cat_register ON register_name = 'organisation' AND code = organisation
