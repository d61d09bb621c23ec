WITH flagged AS (
    SELECT *,
           NOT EXISTS (FROM products p WHERE p.product_id IS NOT DISTINCT FROM s.product_id)
               AS unlisted
    FROM {{dated_sales}} s
)
SELECT store_id, count(*) AS n_rows,
       count(*) - count(DISTINCT (sale_id, product_id, quantity, sale_date, amount)) AS repeats,
       count(*) FILTER (quantity IS NULL) AS null_quantity,
       count(*) FILTER (quantity < 0) AS negative_quantity,
       count(*) FILTER (amount IS NULL) AS null_amount,
       count(*) FILTER (day IS NULL) AS bad_date,
       count(*) FILTER (unlisted) AS unknown_product,
       count(*) FILTER (quantity IS NULL OR quantity < 0 OR amount IS NULL OR day IS NULL
                        OR unlisted) / count(*) AS defect_share
FROM flagged
GROUP BY store_id
