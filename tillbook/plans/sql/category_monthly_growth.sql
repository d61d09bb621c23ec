WITH monthly AS (
    SELECT category, date_trunc('month', sale_date)::DATE AS month, coalesce(sum(cents), 0) AS cents
    FROM {{lines}}
    WHERE sale_date IS NOT NULL
    GROUP BY ALL
)
SELECT m.category, m.month, m.cents / 100 AS revenue,
       m.cents / last_month.cents AS month_ratio, m.cents / last_year.cents AS year_ratio
FROM monthly m
LEFT JOIN monthly last_month
  ON last_month.category IS NOT DISTINCT FROM m.category
 AND last_month.month = m.month - INTERVAL 1 MONTH AND last_month.cents > 0
LEFT JOIN monthly last_year
  ON last_year.category IS NOT DISTINCT FROM m.category
 AND last_year.month = m.month - INTERVAL 1 YEAR AND last_year.cents > 0
