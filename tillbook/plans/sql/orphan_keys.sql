WITH known(dimension, id) AS (
    SELECT 'store', store_id FROM stores UNION SELECT 'product', product_id FROM products
),
used(dimension, id, sales_rows) AS (
    SELECT 'store', store_id, count(*) FROM raw_sales GROUP BY store_id
    UNION ALL SELECT 'product', product_id, count(*) FROM raw_sales GROUP BY product_id
)
SELECT u.*,
       (SELECT min(k.id) FROM known k
        WHERE k.dimension = u.dimension
          AND upper(trim(k.id, ' ')) = upper(trim(u.id, ' '))) AS likely_id
FROM used u
ANTI JOIN known ON known.dimension = u.dimension AND known.id IS NOT DISTINCT FROM u.id
