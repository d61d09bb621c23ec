WITH reported AS (
    SELECT DISTINCT store_id, day FROM {{dated_sales}}
    WHERE store_id IS NOT NULL AND day <= DATE '2026-06-28'
),
steps AS (SELECT *, lead(day) OVER (PARTITION BY store_id ORDER BY day) AS next_day FROM reported)
SELECT store_id, day + 1 AS gap_start, next_day - 1 AS gap_end,
       (next_day - day - 1)::INTEGER AS gap_days
FROM steps
WHERE next_day > day + 1
