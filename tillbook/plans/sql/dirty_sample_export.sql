WITH numbered AS (
    SELECT *,
           (row_number() OVER (ORDER BY sale_id, store_id, product_id, quantity, sale_date, amount)
            - 1) % 40 AS place
    FROM (SELECT DISTINCT * FROM {{sales}} WHERE COLUMNS(*) IS NOT NULL)
)
SELECT sale_id, store_id, product_id,
       CASE WHEN place IN (3, 8, 14, 22, 35) THEN NULL
            WHEN place = 10 THEN -2 ELSE quantity END AS quantity,
       sale_date,
       CASE WHEN place IN (5, 17, 29) THEN NULL
            WHEN place = 20 THEN 750000 ELSE amount END AS amount
FROM (FROM numbered UNION ALL FROM numbered WHERE place IN (0, 7, 15))
