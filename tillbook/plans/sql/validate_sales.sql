SELECT sale_id, store_id, product_id, if(s.quantity < 0, 0, s.quantity) AS quantity,
       day AS sale_date, amount,
       (s.quantity < 0) IS TRUE AS negative_quantity,
       (amount > 500000) IS TRUE AS amount_outlier,
       (s.quantity > 10000) IS TRUE AS large_quantity,
       (day > DATE '2026-06-28') IS TRUE AS future_date
FROM {{dated_sales}} s
