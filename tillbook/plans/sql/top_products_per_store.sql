SELECT store_id, month,
       (row_number() OVER (PARTITION BY store_id, month
                           ORDER BY sum(quantity) DESC, product_name NULLS LAST))::INTEGER
           AS position,
       product_name, sum(quantity)::BIGINT AS units, sum(cents) / 100 AS revenue
FROM (SELECT *, date_trunc('month', sale_date)::DATE AS month FROM {{lines}})
GROUP BY store_id, month, product_name
QUALIFY position <= 3
