SELECT (row_number() OVER (
           ORDER BY sale_id NULLS LAST, store_id NULLS LAST, product_id NULLS LAST,
                    quantity NULLS LAST, sale_date NULLS LAST, amount NULLS LAST
       ))::INTEGER AS position, *
FROM {{sales}}
QUALIFY position <= 5
