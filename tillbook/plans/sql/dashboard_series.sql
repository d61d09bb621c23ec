WITH l AS {{lines}},
points(panel, label, value) AS (
    SELECT 'city', city, sum(cents) / 100 FROM l GROUP BY city
    UNION ALL SELECT 'region', region, sum(cents) / 100 FROM l GROUP BY region
    UNION ALL SELECT 'product', product_name, sum(quantity)::DOUBLE FROM l GROUP BY product_name
    UNION ALL SELECT 'day', sale_date::VARCHAR, sum(cents) / 100 FROM l GROUP BY sale_date
)
SELECT panel,
       if(panel = 'day',
          row_number() OVER (PARTITION BY panel ORDER BY label NULLS FIRST),
          row_number() OVER (PARTITION BY panel ORDER BY value DESC NULLS LAST, label NULLS LAST)
       ) AS position,
       label, value
FROM points
QUALIFY panel <> 'product' OR position <= 7
