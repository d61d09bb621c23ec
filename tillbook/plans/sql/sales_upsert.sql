WITH winners AS (
    SELECT sale_id, store_id, product_id, quantity, sale_date, amount, message_id
    FROM {{uploads}}
    WHERE sale_id IS NOT NULL AND product_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sale_id, product_id
                               ORDER BY received_at DESC, message_id DESC) = 1
)
SELECT * FROM winners
UNION ALL
SELECT s.*, NULL FROM {{sales}} s ANTI JOIN winners USING (sale_id, product_id)
