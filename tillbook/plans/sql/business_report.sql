WITH l AS {{lines}}
SELECT count(*) AS total_transactions,
       sum(cents) / 100 AS total_revenue,
       (SELECT city FROM l GROUP BY 1
        ORDER BY sum(cents) DESC NULLS LAST, 1 NULLS LAST LIMIT 1) AS top_city,
       (SELECT product_name FROM l GROUP BY 1
        ORDER BY sum(quantity) DESC, 1 NULLS LAST LIMIT 1) AS top_product,
       (SELECT category FROM l GROUP BY 1
        ORDER BY sum(cents) DESC NULLS LAST, 1 NULLS LAST LIMIT 1) AS top_category
FROM l
