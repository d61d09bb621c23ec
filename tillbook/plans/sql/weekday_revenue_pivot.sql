SELECT city, category,
       coalesce(sum(cents) FILTER (isodow(sale_date) = 1), 0) / 100 AS mon,
       coalesce(sum(cents) FILTER (isodow(sale_date) = 2), 0) / 100 AS tue,
       coalesce(sum(cents) FILTER (isodow(sale_date) = 3), 0) / 100 AS wed,
       coalesce(sum(cents) FILTER (isodow(sale_date) = 4), 0) / 100 AS thu,
       coalesce(sum(cents) FILTER (isodow(sale_date) = 5), 0) / 100 AS fri,
       coalesce(sum(cents) FILTER (isodow(sale_date) = 6), 0) / 100 AS sat,
       coalesce(sum(cents) FILTER (isodow(sale_date) = 7), 0) / 100 AS sun
FROM {{lines}}
WHERE sale_date IS NOT NULL
GROUP BY city, category
