-- The facts of the star schema with the attributes of their members, but not their keys.
WITH chosen_stores AS (
    SELECT * FROM stores
    QUALIFY row_number() OVER (
        PARTITION BY store_id
        ORDER BY (store_name IS NULL)::INT + (city IS NULL)::INT + (region IS NULL)::INT,
                 store_name, city, region) = 1
),
chosen_products AS (
    SELECT * FROM {{catalog}}
    QUALIFY row_number() OVER (
        PARTITION BY product_id
        ORDER BY (product_name IS NULL)::INT + (category IS NULL)::INT + (price IS NULL)::INT,
                 product_name, category, price) = 1
)
FROM (WITH stores AS (FROM chosen_stores), products AS (FROM chosen_products) FROM {{sales_table}})
