WITH daily AS (
    SELECT store_id, sale_date, coalesce(sum(cents), 0) AS cents
    FROM {{lines}}
    WHERE store_id IS NOT NULL AND sale_date IS NOT NULL
    GROUP BY ALL
)
SELECT store_id, sale_date, cents / 100 AS revenue,
       sum(cents) OVER (w RANGE INTERVAL 6 DAYS PRECEDING) / 100 AS revenue_7d,
       sum(cents) OVER (w RANGE INTERVAL 27 DAYS PRECEDING) / 100 AS revenue_28d,
       sum(cents) OVER (PARTITION BY store_id, year(sale_date) ORDER BY sale_date) / 100
           AS revenue_ytd
FROM daily
WINDOW w AS (PARTITION BY store_id ORDER BY sale_date)
