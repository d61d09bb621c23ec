SELECT 'raw_sales' AS table_name, count(*) AS n_rows, 6 AS n_columns FROM raw_sales
UNION ALL SELECT 'products', count(*), 4 FROM products
UNION ALL SELECT 'stores', count(*), 4 FROM stores
UNION ALL SELECT 'cleaned', count(*), 6 FROM {{cleaned}}
UNION ALL SELECT 'joined', count(*), 12 FROM {{lines}}
