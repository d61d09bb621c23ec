-- The loadable records of the sales files.
WITH records AS (
    SELECT *, ['sale_id', 'store_id', 'product_id', 'quantity', 'sale_date', 'amount'] AS declared
    FROM {{csv_records}}
)
SELECT file_id, record_no, not_numbers,
       cells[list_position(header, 'sale_id')] AS sale_id,
       cells[list_position(header, 'store_id')] AS store_id,
       cells[list_position(header, 'product_id')] AS product_id,
       try_cast(cells[list_position(header, 'quantity')] AS DOUBLE) AS quantity,
       cells[list_position(header, 'sale_date')] AS sale_date,
       try_cast(cells[list_position(header, 'amount')] AS DOUBLE) AS amount,
       list_sort([[header[i], cells[i]] FOR i IN range(1, len(header) + 1)
                  IF cells[i] IS NOT NULL
                     AND NOT (list_contains(declared, header[i])
                              AND list_position(header, header[i]) = i)]) AS extras
FROM records
WHERE source = 'sales' AND header_readable AND list_has_all(header, declared)
  AND NOT malformed AND NOT list_has_any(not_numbers, ['quantity', 'amount'])
