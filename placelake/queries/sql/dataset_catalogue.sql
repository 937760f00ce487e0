SELECT dataset,
       nullif(COLUMNS(* EXCLUDE (dataset, themes, attribution, licence)), ''),
       '{' || list_aggregate(list_sort(themes), 'string_agg', ',') || '}' AS themes,
       nullif(attribution, '') AS attribution_id,
       nullif(licence, '') AS licence_id
FROM cat_dataset
WHERE len(cat_dataset.themes) > 0
