WITH yearly AS (
    SELECT product_id, (DATE '2026-06-28' - sale_date) // 364 AS years_ago,
           sum(quantity) AS units, sum(round_even(amount * 100, 0)::BIGINT) AS cents
    FROM {{cleaned}}
    WHERE quantity > 0 AND sale_date <= DATE '2026-06-28'
    GROUP BY ALL
),
compared AS (
    SELECT coalesce(a.product_id, b.product_id) AS product_id, a.cents AS was, b.cents AS now,
           round_even((b.units - a.units) * a.cents / a.units, 0)::BIGINT AS by_volume
    FROM (FROM yearly WHERE years_ago = 1) a
    FULL JOIN (FROM yearly WHERE years_ago = 0) b ON a.product_id IS NOT DISTINCT FROM b.product_id
)
SELECT (SELECT min(category) FROM products p WHERE p.product_id IS NOT DISTINCT FROM c.product_id)
           AS category,
       coalesce(sum(was), 0) / 100 AS prior_takings,
       coalesce(sum(now) FILTER (was IS NULL), 0) / 100 AS launched,
       coalesce(-sum(was) FILTER (now IS NULL), 0) / 100 AS dropped,
       coalesce(sum(by_volume), 0) / 100 AS volume,
       coalesce(sum(now - was - by_volume), 0) / 100 AS price,
       coalesce(sum(now), 0) / 100 AS takings
FROM compared c
GROUP BY category
