-- The JSON objects in each page's rows. DuckDB respells numbers, so this holds for plainly written ones.
SELECT * FROM (
    SELECT url, fetched_at, generate_subscripts(items, 1)::INT AS row_no, unnest(items) AS record
    FROM (SELECT *, json_extract(page, '$.rows[*]') AS items FROM {{decoded_pages}})
)
WHERE json_type(record) = 'OBJECT'
