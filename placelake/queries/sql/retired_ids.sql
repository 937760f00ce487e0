-- Retired rows with both ids read as integers, null where unreadable.
SELECT *,
       CASE WHEN regexp_full_match(old_entity, ' *[+-]?[0-9]+ *') THEN try_cast(old_entity AS BIGINT) END AS old_id,
       CASE WHEN regexp_full_match(entity, ' *[+-]?[0-9]+ *') THEN try_cast(entity AS BIGINT) END AS new_id,
       edition = max(edition) OVER (PARTITION BY snapshot) AS is_current
FROM snapshot_old_entity
