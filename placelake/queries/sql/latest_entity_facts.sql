SELECT entity, field, fact, value, entry_date, count(*) OVER pair AS facts,
       count(DISTINCT value) OVER pair AS distinct_values
FROM {{sync_facts}}
WHERE entity IS NOT NULL AND field IS NOT NULL
WINDOW pair AS (PARTITION BY entity, field)
QUALIFY row_number() OVER (PARTITION BY entity, field ORDER BY entry_date DESC NULLS LAST, fact DESC) = 1
