SELECT avg(cents) / 100 AS mean_revenue, max(cents) / 100 AS max_revenue,
       min(cents) / 100 AS min_revenue
FROM {{lines}}
