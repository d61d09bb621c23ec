SELECT nullif(product_id, '') AS product_id, nullif(product_name, '') AS product_name,
       nullif(category, '') AS category, price
FROM {{catalog}}
