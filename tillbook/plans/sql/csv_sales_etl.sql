WITH loadable AS (
    SELECT * FROM {{csv_records}}
    WHERE header_readable AND NOT malformed
      AND NOT list_has_any(not_numbers, ['quantity', 'amount', 'price'])
),
raw_sales AS (
    SELECT * EXCLUDE (file_id, record_no, not_numbers)
    FROM {{csv_sales}}
    WHERE NOT list_contains(not_numbers, 'price')
),
products AS (
    SELECT cells[list_position(header, 'product_id')] AS product_id,
           cells[list_position(header, 'product_name')] AS product_name,
           cells[list_position(header, 'category')] AS category,
           try_cast(cells[list_position(header, 'price')] AS DOUBLE) AS price
    FROM loadable
    WHERE source = 'products'
      AND list_has_all(header, ['product_id', 'product_name', 'category', 'price'])
),
stores AS (
    SELECT cells[list_position(header, 'store_id')] AS store_id,
           cells[list_position(header, 'store_name')] AS store_name,
           cells[list_position(header, 'city')] AS city,
           cells[list_position(header, 'region')] AS region
    FROM loadable
    WHERE source = 'stores' AND list_has_all(header, ['store_id', 'store_name', 'city', 'region'])
)
SELECT * FROM {{sales_table}}
