SELECT p.product_id, max(day) AS last_sold, (DATE '2026-06-28' - max(day))::INTEGER AS idle_days,
       count(DISTINCT store_id) AS n_stores
FROM products p
LEFT JOIN {{dated_sales}} s
  ON s.product_id = p.product_id AND quantity > 0 AND day <= DATE '2026-06-28'
WHERE p.product_id IS NOT NULL
GROUP BY p.product_id
HAVING max(day) IS NULL OR max(day) < DATE '2026-03-31'
