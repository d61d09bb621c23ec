WITH both_inputs AS (FROM raw_sales UNION ALL BY NAME FROM {{uploaded_sales}}),
new_lines AS (WITH raw_sales AS (FROM both_inputs) FROM {{lines}})
SELECT store_id, sale_date,
       count(*) FILTER (is_old) AS old_lines, count(*) FILTER (NOT is_old) AS new_lines,
       coalesce(sum(cents) FILTER (is_old), 0) / 100 AS old_revenue,
       coalesce(sum(cents) FILTER (NOT is_old), 0) / 100 AS new_revenue
FROM (SELECT *, true AS is_old FROM {{lines}} UNION ALL SELECT *, false FROM new_lines)
WHERE sale_date <= DATE '2026-06-28'
GROUP BY store_id, sale_date
HAVING new_lines > old_lines
