-- The cleaned sales with store, product and revenue in whole cents.
SELECT s.sale_id, s.store_id, s.product_id, s.quantity, s.sale_date, s.amount,
       t.store_name, t.city, t.region, p.product_name, p.category, p.price,
       round_even(s.quantity * p.price * 100, 0)::BIGINT AS cents
FROM {{cleaned}} s
LEFT JOIN stores t ON s.store_id IS NOT DISTINCT FROM t.store_id
LEFT JOIN {{catalog}} p ON s.product_id IS NOT DISTINCT FROM p.product_id
