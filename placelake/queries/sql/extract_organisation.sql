SELECT code AS organisation,
       nullif(COLUMNS(* EXCLUDE (code, register_name, text, description, plural, wikidata, wikipedia)), '')
FROM cat_register
WHERE register_name = 'organisation'
