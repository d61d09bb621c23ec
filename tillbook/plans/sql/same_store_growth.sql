WITH monthly AS (
    SELECT region, store_id, date_trunc('month', sale_date)::DATE AS month,
           coalesce(sum(cents), 0) AS cents
    FROM {{lines}}
    GROUP BY ALL
)
SELECT m.region, m.month, count(*) AS n_stores, sum(m.cents) / 100 AS revenue,
       sum(p.cents) / 100 AS prior_revenue,
       if(sum(p.cents) > 0, sum(m.cents) / sum(p.cents), NULL) AS ratio
FROM monthly m
JOIN monthly p
  ON p.region IS NOT DISTINCT FROM m.region AND p.store_id = m.store_id
 AND p.month = m.month - INTERVAL 1 YEAR
GROUP BY m.region, m.month
