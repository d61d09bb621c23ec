WITH pairs AS (
    SELECT category, quantity, amount / (quantity * price) AS ratio
    FROM (SELECT DISTINCT * FROM {{sales}})
    JOIN (SELECT DISTINCT product_id, category, price FROM {{catalog}}) USING (product_id)
    WHERE quantity > 0 AND amount > 0 AND price > 0
)
SELECT category, count(*) AS n_pairs,
       regr_slope(ln(quantity), ln(ratio)) AS elasticity,
       regr_intercept(ln(quantity), ln(ratio)) AS intercept,
       if(count(DISTINCT quantity) > 1, regr_r2(ln(quantity), ln(ratio)), NULL) AS r_squared
FROM pairs
WHERE ratio BETWEEN 0.25 AND 4
GROUP BY category
HAVING count(*) >= 30 AND count(DISTINCT ratio) > 1
