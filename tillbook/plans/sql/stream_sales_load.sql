WITH raw_sales AS {{uploaded_sales}} SELECT * FROM {{sales_table}}
