WITH priced AS (
    SELECT product_id, quantity,
           (SELECT c.price FROM {{changes}} c
            WHERE c.product_id = s.product_id AND NOT c.is_deleted AND c.price IS NOT NULL
              AND c.changed_at <= s.sale_date::TIMESTAMP
            ORDER BY c.changed_at DESC, c.update_id DESC LIMIT 1) AS new_price,
           (SELECT max(price) FROM {{catalog}} p WHERE p.product_id = s.product_id) AS list_price
    FROM {{cleaned}} s
    WHERE product_id IS NOT NULL
)
SELECT product_id, count(*) AS transactions, count(new_price) AS repriced,
       sum(round_even(quantity * coalesce(new_price, list_price) * 100, 0)::BIGINT) / 100 AS revenue
FROM priced
GROUP BY product_id
