SELECT start_url, page_no, dataset, coalesce(records, 0) AS page_rows,
       (sum(page_rows) OVER chain)::BIGINT AS received, declared_total,
       last_value(declared_total IGNORE NULLS) OVER chain - received AS shortfall, ending
FROM {{visited_pages}}
LEFT JOIN (SELECT url, count(*) AS records FROM {{page_records}} GROUP BY url) USING (url)
WINDOW chain AS (PARTITION BY start_url ORDER BY page_no)
