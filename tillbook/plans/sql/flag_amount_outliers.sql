SELECT s.*,
       (SELECT max(price) FROM {{catalog}} p
        WHERE p.product_id IS NOT DISTINCT FROM s.product_id) AS list_price
FROM {{sales}} s
WHERE amount > 500000
