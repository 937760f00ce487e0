-- Every combination of link, source, listed endpoint and log row, without any early aggregation.
SELECT link.dataset, s.source, s.endpoint, s.organisation, r.resource, r.start_date, r.end_date, r.entry_date,
       attempt.entry_date AS attempted, attempt.attempt_no
FROM cat_source_dataset link
JOIN cat_source s ON s.source = link.source
JOIN (SELECT *, unnest(endpoints) AS endpoint FROM cat_resource) r ON r.endpoint = s.endpoint
JOIN (SELECT *, row_number() OVER () AS attempt_no FROM cat_log) attempt ON attempt.endpoint = s.endpoint
WHERE link.dataset IN (SELECT dataset FROM cat_dataset)
