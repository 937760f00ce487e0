SELECT e.dataset, e.entity,
       CASE WHEN coalesce(e.prefix, '') = '' OR coalesce(e.reference, '') = '' THEN 'no_key'
            WHEN count(l.entity) = 0 THEN 'unlisted'
            WHEN count(DISTINCT l.entity) > 1 THEN 'ambiguous'
            WHEN min(l.entity) = e.entity THEN 'agrees'
            ELSE 'differs' END AS status,
       count(DISTINCT l.entity) AS candidates,
       min(l.entity) FILTER (l.entity <> e.entity) AS other_entity
FROM {{current_rows}} e
LEFT JOIN cat_lookup l ON l.prefix = nullif(e.prefix, '') AND l.reference = nullif(e.reference, '')
GROUP BY e.dataset, e.entity, e.prefix, e.reference
