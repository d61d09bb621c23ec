SELECT p.*,
       (SELECT count(*) FROM raw_sales s
        WHERE s.product_id IS NOT DISTINCT FROM p.product_id) AS sales_rows
FROM {{catalog}} p
WHERE price <= 0
