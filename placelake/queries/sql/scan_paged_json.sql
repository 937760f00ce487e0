SELECT start_url, page_no, row_no, dataset, url, declared_total,
       CASE WHEN json_type(record, '$.fact') = 'VARCHAR' THEN record ->> '$.fact' END AS fact,
       record::VARCHAR AS record
FROM {{visited_pages}} JOIN {{page_records}} USING (url)
