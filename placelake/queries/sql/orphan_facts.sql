WITH facts AS (
    SELECT fact, try_cast(regexp_extract(entity, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS id FROM {{sync_facts}}
),
held AS (SELECT entity, dataset FROM {{current_rows}})
SELECT fact, id AS entity,
       CASE WHEN id IS NULL THEN 'no_id'
            WHEN id IN (SELECT entity FROM held) THEN 'withdrawn'
            WHEN id IN (SELECT old_id FROM {{retired_ids}} WHERE is_current) THEN 'retired'
            ELSE 'unknown' END AS reason
FROM facts
WHERE NOT EXISTS (FROM held JOIN spec_dataset USING (dataset) WHERE held.entity = id AND collection <> '')
