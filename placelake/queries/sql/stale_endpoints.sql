WITH days AS (
    SELECT DISTINCT endpoint, try_cast(regexp_extract(entry_date, '^\d{4}-\d\d-\d\d') AS DATE) AS day
    FROM cat_log WHERE year(day) > 0
),
attempts AS (
    SELECT endpoint, count(*) AS attempt_days, max(day) AS last_attempt, max(gap)::INT AS longest_gap
    FROM (SELECT *, day - lag(day) OVER (PARTITION BY endpoint ORDER BY day) AS gap FROM days)
    GROUP BY endpoint
),
resources AS (
    SELECT endpoint, max(day) FILTER (year(day) > 0) AS last_new_resource
    FROM (
        SELECT unnest(endpoints) AS endpoint, try_cast(regexp_extract(start_date, '^\d{4}-\d\d-\d\d') AS DATE) AS day
        FROM cat_resource
    )
    GROUP BY endpoint
)
SELECT endpoint, sources, coalesce(attempt_days, 0) AS attempt_days, last_attempt, last_new_resource,
       ((SELECT max(day) FROM days) - last_attempt)::INT AS days_since_attempt,
       ((SELECT max(day) FROM days) - last_new_resource)::INT AS days_since_new, longest_gap
FROM (SELECT endpoint, count(*) AS sources FROM cat_source WHERE endpoint <> '' GROUP BY endpoint)
LEFT JOIN attempts USING (endpoint)
LEFT JOIN resources USING (endpoint)
