SELECT * EXCLUDE (not_numbers)
         REPLACE (nullif(array_to_string([e[1] || '=' || e[2] FOR e IN extras], ';'), '') AS extras)
FROM {{csv_sales}}
