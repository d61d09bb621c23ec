SELECT grouping(region, category, month)::INTEGER AS rolled_up, region, category, month,
       count(*) AS transactions, count(DISTINCT sale_id) AS receipts,
       sum(quantity)::BIGINT AS units, sum(cents) / 100 AS revenue
FROM (SELECT *, date_trunc('month', sale_date)::DATE AS month FROM {{lines}})
GROUP BY CUBE (region, category, month)
HAVING count(*) > 0
