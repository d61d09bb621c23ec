WITH earners AS (
    SELECT product_id, sum(cents) AS earned FROM {{lines}}
    WHERE product_id IS NOT NULL
    GROUP BY product_id
    HAVING earned > 0
),
ranked AS (
    SELECT *, row_number() OVER w AS position, sum(earned) OVER w AS so_far,
           sum(earned) OVER () AS total
    FROM earners
    WINDOW w AS (ORDER BY earned DESC, product_id)
)
SELECT product_id, earned / 100 AS revenue, position, so_far / total AS cumulative_share,
       CASE WHEN 100 * (so_far - earned) < 80 * total THEN 'A'
            WHEN 100 * (so_far - earned) < 95 * total THEN 'B'
            ELSE 'C' END AS abc_class
FROM ranked
