WITH raw_sales AS {{uploaded_sales}}
SELECT sale_date,
       (row_number() OVER (PARTITION BY sale_date ORDER BY sum(quantity) DESC, product_id))::INTEGER
           AS position,
       product_id, sum(quantity)::BIGINT AS units
FROM {{cleaned}}
WHERE sale_date IS NOT NULL AND product_id IS NOT NULL
GROUP BY sale_date, product_id
QUALIFY position <= 7
