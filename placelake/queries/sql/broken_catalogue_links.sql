WITH uses(link, kind, value) AS (
    SELECT 'cat_source_dataset.source', 'source', source FROM cat_source_dataset
    UNION ALL SELECT 'cat_source_dataset.dataset', 'dataset', dataset FROM cat_source_dataset
    UNION ALL SELECT 'cat_source.organisation', 'organisation', organisation FROM cat_source
    UNION ALL SELECT 'cat_lookup.organisation', 'organisation', organisation FROM cat_lookup
    UNION ALL SELECT 'cat_resource.endpoints', 'endpoint', unnest(endpoints) FROM cat_resource
    UNION ALL SELECT 'cat_log.endpoint', 'endpoint', endpoint FROM cat_log
    UNION ALL SELECT 'cat_lookup.endpoint', 'endpoint', endpoint FROM cat_lookup
    UNION ALL SELECT 'cat_lookup.resource', 'resource', resource FROM cat_lookup
),
known(kind, value) AS (
    SELECT 'source', source FROM cat_source
    UNION SELECT 'dataset', dataset FROM cat_dataset
    UNION SELECT 'organisation', code FROM cat_register WHERE register_name = 'organisation'
    UNION SELECT 'endpoint', endpoint FROM cat_source
    UNION SELECT 'resource', resource FROM cat_resource
)
SELECT link, value, count(*) AS occurrences
FROM uses ANTI JOIN known USING (kind, value)
WHERE value <> ''
GROUP BY ALL
