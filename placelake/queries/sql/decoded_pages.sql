-- Each stored page once, with its body as JSON if that is a well-formed object.
SELECT DISTINCT url, dataset, fetched_at,
       CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body::JSON END END AS page,
       CASE WHEN json_type(page, '$.next_url') = 'VARCHAR' THEN nullif(page ->> '$.next_url', '') END AS next_url,
       CASE WHEN json_type(page, '$.filtered_table_rows_count') LIKE '%BIGINT'
            THEN try_cast(page ->> '$.filtered_table_rows_count' AS BIGINT) END AS declared_total
FROM fact_page
