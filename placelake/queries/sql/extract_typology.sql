SELECT code AS typology, nullif(COLUMNS('^(name|description|.*_date|plural|text|wiki.*)$'), '')
FROM cat_register
WHERE register_name = 'typology'
