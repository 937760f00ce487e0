SELECT nullif(dataset, '') AS dataset_collection, nullif(p.resource, '') AS resource,
       nullif(end_date, '') AS resource_end_date, nullif(entry_date, '') AS resource_entry_date,
       nullif(start_date, '') AS last_updated,
       nullif(max(attempted) OVER (PARTITION BY dataset), '') AS last_collection_attempt
FROM {{lineage_paths}} p
QUALIFY row_number() OVER (PARTITION BY dataset ORDER BY start_date DESC NULLS LAST, p.resource DESC) = 1
