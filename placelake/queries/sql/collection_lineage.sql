SELECT dataset, source, endpoint, organisation, count(DISTINCT resource) AS resources,
       count(DISTINCT attempt_no) AS attempts, count(*) AS paths,
       max(nullif(start_date, '')) AS last_updated, max(nullif(attempted, '')) AS last_attempt
FROM {{lineage_paths}}
GROUP BY ALL
