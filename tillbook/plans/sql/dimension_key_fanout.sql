WITH listed(dimension, id, dimension_rows, variants) AS (
    SELECT 'store', store_id, count(*), count(DISTINCT (store_name, city, region))
    FROM stores GROUP BY store_id
    UNION ALL
    SELECT 'product', product_id, count(*), count(DISTINCT (product_name, category, price))
    FROM {{catalog}} GROUP BY product_id
),
used(dimension, id, n) AS (
    SELECT 'store', store_id, count(*) FROM raw_sales GROUP BY store_id
    UNION ALL SELECT 'product', product_id, count(*) FROM raw_sales GROUP BY product_id
)
SELECT l.*, coalesce(n, 0) AS sales_rows, coalesce(n, 0) * (dimension_rows - 1) AS extra_rows
FROM listed l LEFT JOIN used u ON l.dimension = u.dimension AND l.id IS NOT DISTINCT FROM u.id
WHERE dimension_rows > 1
