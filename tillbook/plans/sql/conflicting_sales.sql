SELECT sale_id, product_id, count(*) AS n_rows,
       count(DISTINCT (store_id, quantity, sale_date, amount)) AS variants,
       concat_ws(',',
                 if(count(DISTINCT [store_id]) > 1, 'store_id', NULL),
                 if(count(DISTINCT [quantity]) > 1, 'quantity', NULL),
                 if(count(DISTINCT [sale_date]) > 1, 'sale_date', NULL),
                 if(count(DISTINCT [amount]) > 1, 'amount', NULL)) AS differing
FROM {{sales}}
WHERE sale_id IS NOT NULL AND product_id IS NOT NULL
GROUP BY sale_id, product_id
HAVING variants > 1
