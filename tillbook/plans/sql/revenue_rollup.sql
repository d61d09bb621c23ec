WITH subtotals AS (
    SELECT 3 - bit_count(grouping(region, city, store_name)) AS depth, region, city, store_name,
           count(*) AS transactions, sum(quantity)::BIGINT AS units, sum(cents) AS cents
    FROM {{lines}}
    GROUP BY ROLLUP (region, city, store_name)
    HAVING count(*) > 0
)
SELECT ['total', 'region', 'city', 'store'][s.depth + 1] AS level, s.region, s.city, s.store_name,
       s.transactions, s.units, s.cents / 100 AS revenue,
       s.cents / nullif(parent.cents, 0) AS parent_share
FROM subtotals s
LEFT JOIN subtotals parent
  ON parent.depth = s.depth - 1
 AND parent.region IS NOT DISTINCT FROM if(s.depth > 1, s.region, NULL)
 AND parent.city IS NOT DISTINCT FROM if(s.depth > 2, s.city, NULL)
