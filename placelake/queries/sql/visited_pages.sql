WITH RECURSIVE pages AS {{decoded_pages}},
walk AS (
    SELECT url AS start_url, dataset, url, next_url, [url] AS seen FROM pages WHERE NOT contains(url, '_next=')
    UNION ALL
    SELECT start_url, walk.dataset, pages.url, pages.next_url, list_append(seen, pages.url)
    FROM walk JOIN pages ON pages.url = walk.next_url WHERE NOT list_contains(seen, pages.url)
)
SELECT start_url, len(seen)::INT AS page_no, walk.dataset, url, declared_total,
       CASE WHEN page IS NULL THEN 'unreadable' WHEN walk.next_url IS NULL THEN 'end'
            WHEN walk.next_url NOT IN (SELECT url FROM pages) THEN 'lost'
            WHEN list_contains(seen, walk.next_url) THEN 'cycle' END AS ending
FROM walk JOIN pages USING (url)
