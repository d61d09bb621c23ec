SELECT sale_id,
       coalesce((SELECT t.store_id FROM stores t
                 WHERE upper(trim(t.store_id, ' ')) = upper(trim(s.store_id, ' '))
                 ORDER BY t.store_id <> s.store_id, t.store_id LIMIT 1),
                s.store_id) AS store_id,
       coalesce((SELECT p.product_id FROM products p
                 WHERE upper(trim(p.product_id, ' ')) = upper(trim(s.product_id, ' '))
                 ORDER BY p.product_id <> s.product_id, p.product_id LIMIT 1),
                s.product_id) AS product_id,
       if(isnan(quantity), NULL, quantity) AS quantity,
       coalesce(sale_day::VARCHAR, sale_date) AS sale_date,
       if(isnan(amount), NULL, amount) AS amount
FROM {{till_dates}} s
