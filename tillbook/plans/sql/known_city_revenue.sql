SELECT city, coalesce(sum(cents), 0) / 100 AS city_revenue,
       row_number() OVER (ORDER BY coalesce(sum(cents), 0) DESC, city) AS position
FROM {{lines}}
WHERE city IS NOT NULL
GROUP BY city
