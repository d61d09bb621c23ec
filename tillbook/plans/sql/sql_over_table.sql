SELECT region, category, count(*) AS transactions, count(DISTINCT sale_id) AS receipts,
       sum(quantity)::BIGINT AS units, sum(cents) / 100 AS revenue,
       min(sale_date) AS first_day, max(sale_date) AS last_day
FROM {{lines}}
GROUP BY ALL
