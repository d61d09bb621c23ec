-- Each rule with the number of raw rows that break it, if any do.
WITH s AS {{dated_sales}},
breaches(source, rule, action) AS (
    SELECT 'sales', 'negative_quantity', 'corrected' FROM s WHERE quantity < 0
    UNION ALL SELECT 'sales', 'amount_outlier', 'flagged' FROM s WHERE amount > 500000
    UNION ALL SELECT 'sales', 'large_quantity', 'flagged' FROM s WHERE quantity > 10000
    UNION ALL SELECT 'sales', 'future_date', 'flagged' FROM s WHERE day > DATE '2026-06-28'
    UNION ALL SELECT 'products', 'nonpositive_price', 'flagged' FROM {{catalog}} WHERE price <= 0
)
SELECT source, rule, action, count(*) AS n_rows FROM breaches GROUP BY ALL
