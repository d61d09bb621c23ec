WITH totals AS (
    SELECT store_name, city, sale_date, abs(sum(cents))::BIGINT AS size,
           if(sum(cents) < 0, 'Rs -', 'Rs ') AS prefix
    FROM {{lines}}
    GROUP BY ALL
)
SELECT store_name, city, sale_date,
       prefix || format('{:,}.{:02d}', size // 100, size % 100) AS exact_label,
       prefix || format('{:,}', round_even(size / 100, 0)::BIGINT) AS whole_label
FROM totals
