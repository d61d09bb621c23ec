-- Each delivered file's status and its numbers of records.
WITH counts AS (
    SELECT file_id, count(*) AS n, count(*) FILTER (malformed) AS n_malformed
    FROM {{csv_records}}
    GROUP BY ALL
),
required(source, names) AS (
    VALUES ('sales', ['sale_id', 'store_id', 'product_id', 'quantity', 'sale_date', 'amount']),
           ('products', ['product_id', 'product_name', 'category', 'price']),
           ('stores', ['store_id', 'store_name', 'city', 'region'])
)
SELECT f.file_id, f.source,
       CASE WHEN f.content IS NULL THEN 'missing'
            WHEN h.fields IS NULL THEN 'empty'
            WHEN h.unclosed THEN 'malformed'
            WHEN NOT list_has_all(h.fields, required.names) THEN 'missing_column'
            WHEN n_malformed > 0 THEN 'malformed'
            ELSE 'ok' END AS status,
       coalesce(n, 0) AS records, coalesce(n_malformed, 0) AS malformed_records
FROM csv_files f
LEFT JOIN required ON f.source = required.source
LEFT JOIN {{csv_lines}} h ON f.file_id = h.file_id AND h.record_no = 0
LEFT JOIN counts ON f.file_id = counts.file_id
