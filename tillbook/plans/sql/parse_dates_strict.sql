SELECT sale_date AS date_text, count(*) AS n_rows, count(DISTINCT store_id) AS n_stores
FROM {{dated_sales}}
WHERE sale_date IS NOT NULL AND day IS NULL
GROUP BY ALL
