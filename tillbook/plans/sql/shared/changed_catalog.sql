-- The catalogue after the latest change of each product.
SELECT product_id, product_name, category, price, update_id
FROM {{changes}}
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY changed_at DESC, update_id DESC) = 1
    AND NOT is_deleted
UNION ALL
SELECT p.*, NULL FROM {{catalog}} p ANTI JOIN product_updates USING (product_id)
