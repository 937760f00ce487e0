SELECT collection, count(*) AS dataset_count, string_agg(dataset, ',' ORDER BY dataset) AS datasets
FROM cat_dataset
WHERE len(themes) > 0 AND collection <> ''
GROUP BY collection
