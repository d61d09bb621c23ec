WITH offered AS (
    SELECT received_at::DATE AS load_day, sale_id, store_id, product_id,
           if(quantity < 0, 0, quantity) AS quantity, day AS sale_date, amount
    FROM {{uploads}}
    UNION ALL BY NAME
    FROM {{repaired}}
),
marked AS (
    SELECT *,
           row_number() OVER (PARTITION BY sale_id, store_id, product_id,
                                           quantity, sale_date, amount
                              ORDER BY load_day NULLS FIRST) = 1 AS is_new
    FROM offered
)
SELECT load_day, count(*) AS rows_in, count(*) FILTER (NOT is_new) AS duplicates_removed,
       count(*) FILTER (is_new AND amount IS NULL) AS nulls_dropped,
       count(amount) FILTER (is_new) AS rows_added,
       coalesce(sum(trunc(quantity)) FILTER (is_new AND amount IS NOT NULL), 0)::BIGINT
           AS units_added
FROM marked
WHERE load_day IS NOT NULL
GROUP BY load_day
