WITH RECURSIVE links AS (
    SELECT entity AS a, max(entity) OVER (PARTITION BY prefix, reference) AS b
    FROM cat_lookup WHERE prefix <> '' AND reference <> ''
    UNION
    SELECT old_id, new_id FROM {{retired_ids}} WHERE is_current AND status = '301'
),
both_ways AS (SELECT a, b FROM links WHERE a <> b UNION SELECT b, a FROM links WHERE a <> b),
reach AS (
    SELECT a AS entity, a AS other FROM both_ways
    UNION
    SELECT entity, b FROM reach JOIN both_ways ON a = other
)
SELECT entity, min(other) AS group_id, count(*) AS group_size FROM reach GROUP BY entity
