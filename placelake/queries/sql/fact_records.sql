-- Each record with the names of its members, and its values with falsy ones as null.
WITH members AS (
    SELECT *, json_keys(record) AS members,
           [CASE WHEN json_extract(record, name)::VARCHAR NOT IN ('""', '0', '-0', '0.0', '-0.0', 'false', '[]', '{}')
                 THEN json_extract_string(record, name) END
            FOR name IN ['fact', 'entity', 'field', 'value', 'reference_entity', 'priority', 'entry_date',
                         'start_date', 'end_date', 'resource']] AS v
    FROM {{page_records}}
)
SELECT url, fetched_at, row_no, members, v[1] AS fact, v[2] AS entity, v[3] AS field, v[4] AS value,
       v[5] AS reference_entity, v[6] AS priority, v[7] AS entry_date, v[8] AS start_date, v[9] AS end_date,
       v[10] AS resource
FROM members
