-- The products with NaN as null.
SELECT * REPLACE (if(isnan(price), NULL, price) AS price) FROM products
