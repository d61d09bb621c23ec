SELECT region, sum(cents) / 100 AS rev,
       round_even(1000 * sum(cents) / nullif(sum(sum(cents)) OVER (), 0), 0) / 10 AS share_percent,
       row_number() OVER (ORDER BY sum(cents) DESC NULLS LAST, region NULLS LAST) AS position
FROM {{lines}}
GROUP BY region
