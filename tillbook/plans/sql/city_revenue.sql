SELECT city, sum(cents) / 100 AS rev,
       row_number() OVER (ORDER BY sum(cents) DESC NULLS LAST, city NULLS LAST) AS position,
       'Rs ' || if(sum(cents) < 0, '-', '')
           || round_even(abs(sum(cents)) / 100000, 0)::BIGINT || 'K' AS label
FROM {{lines}}
GROUP BY city
