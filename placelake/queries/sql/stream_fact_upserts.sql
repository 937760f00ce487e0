SELECT fact,
       last(entity ORDER BY position) FILTER ('entity' IN members) AS entity,
       last(field ORDER BY position) FILTER ('field' IN members) AS field,
       last(value ORDER BY position) FILTER ('value' IN members) AS value,
       last(reference_entity ORDER BY position) FILTER ('reference_entity' IN members) AS reference_entity,
       last(priority ORDER BY position) FILTER ('priority' IN members) AS priority,
       last(entry_date ORDER BY position) FILTER ('entry_date' IN members) AS entry_date,
       last(start_date ORDER BY position) FILTER ('start_date' IN members) AS start_date,
       last(end_date ORDER BY position) FILTER ('end_date' IN members) AS end_date,
       max(fetched_at) AS last_fetched_at
FROM (SELECT *, row_number() OVER (ORDER BY fetched_at, url, row_no) AS position FROM {{fact_records}})
WHERE fact IS NOT NULL
GROUP BY fact
