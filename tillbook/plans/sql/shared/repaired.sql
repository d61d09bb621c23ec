-- The sales as they are compared when repeats are removed.
SELECT * EXCLUDE (day) REPLACE (if(quantity < 0, 0, quantity) AS quantity, day AS sale_date)
FROM {{dated_sales}}
