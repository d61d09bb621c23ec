SELECT sale_date, sum(cents) / 100 AS rev, strftime(sale_date, '%m-%d') AS label,
       row_number() OVER (ORDER BY sale_date NULLS FIRST) AS position
FROM {{lines}}
GROUP BY sale_date
