SELECT snapshot, edition, column_name,
       count(*) FILTER (value IS NULL) AS nulls,
       count(*) FILTER (value = '') AS empties,
       count(*) FILTER (regexp_full_match(value, ' +')) AS spaces,
       count(*) FILTER (regexp_matches(value, '[^ ]')) AS filled,
       count(DISTINCT value) FILTER (regexp_matches(value, '[^ ]')) AS distinct_values,
       coalesce(max(length(value)), 0) AS max_length
FROM snapshot_entity
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (snapshot, edition, entity))))
GROUP BY ALL
