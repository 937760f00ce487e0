WITH rules(rule_verdict, rule_host, rule_path) AS (
    VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'), ('block', 'example.com', '/de/'), ('allow', 'org', '/fr/')
), parsed AS (
    SELECT page_id, coalesce(url, '') AS address,
        translate(regexp_extract(address, '://([^/?#]*)', 1), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(address, '://[^/?#]*([^?#]*)', 1) AS path,
        regexp_replace(lower(coalesce(try(url_decode(address)), address)), '[^\pL\pN]+', ' ', 'g') AS spaced,
        ' ' || regexp_replace(spaced, '\pN+', ' 0 ', 'g') || ' ' AS words
    FROM pages
), counted AS (
    SELECT *, len(list_filter({strict}, lambda term: contains(words, ' ' || term || ' '))) AS strict_hits,
        list_filter({soft}, lambda soft: contains(words, ' ' || soft.term || ' ')) AS found
    FROM parsed
), weighed AS (
    SELECT *, len(found) AS soft_hits, coalesce(list_sum(list_transform(found, lambda soft: soft.weight)), 0)::DOUBLE AS soft_weight
    FROM counted
)
SELECT page_id, host, path, rule_host || rule_path AS rule,
    coalesce(rule_verdict, CASE WHEN strict_hits > 0 OR soft_hits > 1 AND soft_weight >= 1 THEN 'block' ELSE 'allow' END) AS verdict,
    strict_hits, soft_hits, soft_weight
FROM weighed LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
