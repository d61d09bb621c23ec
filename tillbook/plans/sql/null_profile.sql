WITH counts AS (
    SELECT 'raw_sales' AS table_name, count(*) AS n_rows, count(COLUMNS(*)) FROM {{sales}}
    UNION ALL BY NAME
    SELECT 'products' AS table_name, count(*) AS n_rows, count(COLUMNS(*)) FROM {{catalog}}
    UNION ALL BY NAME
    SELECT 'stores' AS table_name, count(*) AS n_rows, count(COLUMNS(*)) FROM stores
)
SELECT table_name, column_name, n_rows - filled AS n_missing,
       round_even((n_rows - filled) * 1000 / n_rows, 0) / 10 AS percent_missing
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (table_name, n_rows)) INTO NAME column_name VALUE filled)
WHERE filled < n_rows
