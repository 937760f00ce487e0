SELECT snapshot, edition, entity, nullif(COLUMNS(* EXCLUDE (snapshot, edition, entity)), '')
FROM {{current_rows}}
