SELECT row_id AS id, entity, nullif(COLUMNS(* EXCLUDE (row_id, entity)), '') FROM cat_lookup
