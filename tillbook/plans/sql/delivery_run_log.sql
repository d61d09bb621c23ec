WITH logged AS (
    SELECT f.* EXCLUDE (content), status, regexp_extract(file_name, '(?s)^(.*)/', 1) AS folder
    FROM csv_files f JOIN {{file_statuses}} USING (file_id)
),
runs AS (SELECT * FROM logged WHERE source = 'sales'),
inputs AS (
    SELECT file_id AS run_id, file_id, source, status FROM runs
    UNION ALL
    SELECT r.file_id, f.file_id, f.source, f.status
    FROM runs r JOIN logged f ON f.folder = r.folder AND f.logged_at <= r.logged_at
    WHERE f.source <> 'sales'
    QUALIFY row_number() OVER (PARTITION BY r.file_id, f.source, f.file_name
                               ORDER BY f.logged_at DESC, f.file_id DESC) = 1
),
faults AS (
    SELECT r.file_id AS run_id, s.source AS failed_source, coalesce(i.status, 'absent') AS cause
    FROM runs r
    CROSS JOIN (VALUES (1, 'sales'), (2, 'products'), (3, 'stores')) s(turn, source)
    LEFT JOIN inputs i ON i.run_id = r.file_id AND i.source = s.source
    WHERE cause <> 'ok'
    QUALIFY row_number() OVER (PARTITION BY r.file_id ORDER BY turn, i.file_id) = 1
),
listed AS (
    SELECT run_id, r.source, try_cast(cells[list_position(header, 'price')] AS DOUBLE) AS price,
           cells[list_position(header, if(r.source = 'stores', 'store_id', 'product_id'))] AS id
    FROM {{csv_records}} r JOIN inputs USING (file_id)
    WHERE r.source <> 'sales' AND NOT list_has_any(not_numbers, ['quantity', 'amount', 'price'])
),
raw_sales AS (
    SELECT * EXCLUDE (record_no, not_numbers)
    FROM {{csv_sales}}
    WHERE NOT list_contains(not_numbers, 'price')
),
read_in AS (
    SELECT file_id, count(*) AS n_read, count(sale_date) - count(day) AS n_lost
    FROM {{dated_sales}}
    GROUP BY ALL
),
kept AS (
    SELECT file_id, count(*) AS n_distinct, count(amount) AS n_charged
    FROM (SELECT DISTINCT * FROM {{repaired}})
    GROUP BY ALL
),
joined AS (
    SELECT file_id, count(*) AS n_lines, sum(round_even(quantity * p.price * 100, 0)) AS cents
    FROM {{cleaned}} s
    LEFT JOIN (FROM listed WHERE source = 'stores') t
           ON t.run_id = s.file_id AND t.id IS NOT DISTINCT FROM s.store_id
    LEFT JOIN (FROM listed WHERE source = 'products') p
           ON p.run_id = s.file_id AND p.id IS NOT DISTINCT FROM s.product_id
    GROUP BY ALL
)
SELECT run_id AS file_id, 'FAILED' AS status, failed_source, cause FROM faults
UNION ALL BY NAME
SELECT file_id, 'SUCCESS' AS status, coalesce(n_read, 0) AS rows_in,
       coalesce(n_lost, 0) AS dates_lost, coalesce(n_read - n_distinct, 0) AS duplicates_removed,
       coalesce(n_distinct - n_charged, 0) AS nulls_dropped, coalesce(n_lines, 0) AS rows_out,
       cents / 100 AS total_revenue
FROM runs
LEFT JOIN read_in USING (file_id) LEFT JOIN kept USING (file_id) LEFT JOIN joined USING (file_id)
WHERE file_id NOT IN (SELECT run_id FROM faults)
