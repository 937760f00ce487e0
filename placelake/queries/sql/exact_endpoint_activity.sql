WITH links AS (SELECT DISTINCT dataset, endpoint FROM cat_source_dataset JOIN cat_source USING (source)),
attempts AS (
    SELECT dataset, endpoint, unnest([entry_date[:7], 'all']) AS month
    FROM cat_log JOIN links USING (endpoint)
    WHERE endpoint <> '' AND dataset <> '' AND regexp_matches(entry_date, '^\d{4}-\d\d')
)
SELECT dataset, month, count(*) AS attempts, count(DISTINCT endpoint) AS endpoints FROM attempts GROUP BY ALL
