WITH receipts AS (
    SELECT region, sale_id, count(*) AS n_lines, coalesce(sum(cents), 0)::DOUBLE AS worth
    FROM {{lines}}
    WHERE sale_id IS NOT NULL
    GROUP BY ALL
)
SELECT region, count(*) AS receipts, avg(n_lines) AS mean_lines, avg(worth) / 100 AS mean_value,
       quantile_cont(worth, 0.5) / 100 AS p50, quantile_cont(worth, 0.9) / 100 AS p90,
       quantile_cont(worth, 0.99) / 100 AS p99
FROM receipts
GROUP BY region
