WITH matches AS (SELECT * FROM cat_source_dataset JOIN cat_source USING (source))
SELECT dataset AS dataset_publication,
       count(DISTINCT organisation) AS expected_publisher_count,
       count(DISTINCT organisation) FILTER (endpoint <> '') AS publisher_count
FROM matches
GROUP BY ALL
