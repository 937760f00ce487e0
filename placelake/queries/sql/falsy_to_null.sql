SELECT * EXCLUDE (fetched_at, members, resource) FROM {{fact_records}}
