-- The stored sales table.
SELECT * EXCLUDE (cents), cents / 100 AS total_revenue FROM {{lines}}
