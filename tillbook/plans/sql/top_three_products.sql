SELECT (row_number() OVER (
           ORDER BY sum(quantity) DESC, product_name NULLS LAST, category NULLS LAST
       ))::INTEGER AS position,
       product_name, category, sum(quantity)::BIGINT AS total_qty_sold,
       sum(cents) / 100 AS total_revenue
FROM {{lines}}
GROUP BY product_name, category
QUALIFY position <= 3
