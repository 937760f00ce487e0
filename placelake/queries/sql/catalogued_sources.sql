SELECT dataset, source, endpoint, organisation, count(*) AS links
FROM cat_source_dataset JOIN cat_source USING (source)
WHERE dataset IN (SELECT dataset FROM cat_dataset)
GROUP BY ALL
