WITH daily AS (
    SELECT store_id, day AS sale_date, count(*) AS n_rows
    FROM (SELECT DISTINCT * FROM {{dated_sales}})
    WHERE store_id IS NOT NULL AND day IS NOT NULL
    GROUP BY store_id, day
),
medians AS (SELECT store_id, median(n_rows) AS median_rows FROM daily GROUP BY ALL),
spreads AS (
    SELECT store_id, median_rows, median(abs(n_rows - median_rows)) AS mad
    FROM daily JOIN medians USING (store_id)
    GROUP BY store_id, median_rows
)
SELECT *, (n_rows - median_rows) / greatest(mad, 1) AS score
FROM daily JOIN spreads USING (store_id)
WHERE abs(score) > 5
