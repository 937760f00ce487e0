SELECT register_name, code, nullif(COLUMNS('^(text|.*_date)$'), '')
FROM cat_register
WHERE register_name IN ('attribution', 'licence')
