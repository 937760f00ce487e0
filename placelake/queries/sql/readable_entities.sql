-- Entity rows with their publisher read as an integer, and whether their geometry is readable.
-- Every coordinate pair is rewritten as "p" and all spacing dropped, which leaves a skeleton to match.
WITH spelled AS (
    SELECT *,
           regexp_replace(regexp_replace(regexp_replace(
               upper(geometry), '\bEMPTY', 'e', 'g'),
               '[+-]?(\d+\.?\d*|\.\d+)(E[+-]?\d+)?\s+[+-]?(\d+\.?\d*|\.\d+)(E[+-]?\d+)?', 'p', 'g'),
               '\s', '', 'g') AS skeleton,
           [try_cast(regexp_extract_all(path, '[^\s,]+') AS DOUBLE[])
            FOR path IN regexp_extract_all(geometry, '[-+.0-9][-+.0-9eE\s,]*[.0-9]')] AS paths
    FROM snapshot_entity
)
SELECT * EXCLUDE (skeleton, paths),
       CASE WHEN regexp_full_match(organisation_entity, ' *[+-]?[0-9]+ *')
            THEN try_cast(organisation_entity AS BIGINT) END AS organisation_id,
       coalesce(
           regexp_full_match(skeleton,
               '(MULTI)?(POINT|LINESTRING|POLYGON)e|POINT\(p\)|LINESTRING\(p(,p)+\)'
               || '|MULTIPOINT\((p|e|\(p\))(,(p|e|\(p\)))*\)'
               || '|MULTILINESTRING\((e|\(p(,p)+\))(,(e|\(p(,p)+\)))*\)'
               || '|POLYGON\(\(p(,p){3,}\)(,\(p(,p){3,}\))*\)'
               || '|MULTIPOLYGON\((e|\(\(p(,p){3,}\)(,\(p(,p){3,}\))*\))(,(e|\(\(p(,p){3,}\)(,\(p(,p){3,}\))*\)))*\)')
           AND regexp_matches(upper(geometry), '^\s*(MULTI)?(POINT|LINESTRING|POLYGON)')
           AND len([n FOR n IN flatten(paths) IF n IS NULL OR NOT isfinite(n)]) = 0
           AND (skeleton NOT LIKE '%POLYGON%' OR len([ring FOR ring IN paths IF ring[:2] <> ring[-2:]]) = 0),
           false) AS geometry_readable
FROM spelled
