WITH records AS (
    SELECT 1 AS sync, * FROM {{synced_records}}
    UNION ALL
    SELECT 2, * FROM {{synced_records fact_page=fact_page_later}}
),
states AS (
    SELECT fact, through, max(sync) AS last_sync, {
        'entity': last(entity ORDER BY sync, position) FILTER ('entity' IN members),
        'field': last(field ORDER BY sync, position) FILTER ('field' IN members),
        'value': last(value ORDER BY sync, position) FILTER ('value' IN members),
        'reference_entity': last(reference_entity ORDER BY sync, position) FILTER ('reference_entity' IN members),
        'priority': last(priority ORDER BY sync, position) FILTER ('priority' IN members),
        'entry_date': last(entry_date ORDER BY sync, position) FILTER ('entry_date' IN members),
        'start_date': last(start_date ORDER BY sync, position) FILTER ('start_date' IN members),
        'end_date': last(end_date ORDER BY sync, position) FILTER ('end_date' IN members),
        'resource': last(resource ORDER BY sync, position) FILTER ('resource' IN members)
    } AS state
    FROM records JOIN (VALUES (1), (2)) syncs(through) ON sync <= through
    GROUP BY fact, through
)
SELECT later.fact, unnest(later.state),
       CASE WHEN earlier.fact IS NULL THEN 'inserted' WHEN later.last_sync = 1 THEN 'untouched'
            WHEN later.state IS DISTINCT FROM earlier.state THEN 'updated' ELSE 'unchanged' END AS action,
       earlier.state.value AS previous_value
FROM (FROM states WHERE through = 2) later LEFT JOIN (FROM states WHERE through = 1) earlier ON earlier.fact = later.fact
