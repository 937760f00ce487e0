-- The keyed records of the collected datasets, numbered in the order in which a sync applies them.
SELECT *, row_number() OVER (ORDER BY dataset, start_url, page_no, row_no) AS position
FROM {{visited_pages}} JOIN {{fact_records}} USING (url)
WHERE fact IS NOT NULL AND dataset IN (SELECT dataset FROM cat_dataset WHERE collection <> '' AND len(themes) > 0)
