-- Totals per store and day.
SELECT store_name, city, sale_date, count(*) AS transactions,
       sum(quantity)::BIGINT AS total_qty, sum(cents) / 100 AS daily_revenue
FROM {{lines}}
GROUP BY ALL
