SELECT * FROM {{sales_table}}
