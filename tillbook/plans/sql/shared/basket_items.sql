-- The products on each receipt.
SELECT DISTINCT sale_id, product_id
FROM raw_sales
WHERE sale_id IS NOT NULL AND product_id IS NOT NULL
