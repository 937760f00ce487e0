WITH bounds AS (
    SELECT dataset,
           try_cast(regexp_extract(entity_minimum, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS lowest,
           try_cast(regexp_extract(entity_maximum, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS highest
    FROM cat_dataset
)
SELECT dataset, entity, count(*) OVER (PARTITION BY entity) AS datasets_sharing,
       coalesce(entity < lowest, false) OR coalesce(entity > highest, false) AS out_of_range
FROM {{current_rows}} LEFT JOIN bounds USING (dataset)
QUALIFY datasets_sharing > 1 OR out_of_range
