SELECT dataset, count(DISTINCT attempt_no) AS attempts, nullif(max(attempted), '') AS last_collection_attempt
FROM {{lineage_paths}}
GROUP BY dataset
