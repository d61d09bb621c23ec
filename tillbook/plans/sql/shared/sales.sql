-- The raw sales with NaN as null.
SELECT * REPLACE (if(isnan(quantity), NULL, quantity) AS quantity,
                  if(isnan(amount), NULL, amount) AS amount)
FROM raw_sales
