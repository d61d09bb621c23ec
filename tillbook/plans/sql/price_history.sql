WITH states AS (
    SELECT product_id, changed_at, is_deleted, if(is_deleted, NULL, price) AS price
    FROM {{changes}}
    QUALIFY row_number() OVER (PARTITION BY product_id, changed_at ORDER BY update_id DESC) = 1
),
starts AS (
    SELECT * FROM states
    WINDOW w AS (PARTITION BY product_id ORDER BY changed_at)
    QUALIFY is_deleted IS DISTINCT FROM lag(is_deleted) OVER w
         OR price IS DISTINCT FROM lag(price) OVER w
),
periods AS (
    SELECT *, lead(changed_at) OVER (PARTITION BY product_id ORDER BY changed_at) AS valid_to
    FROM starts
)
SELECT product_id,
       (row_number() OVER (PARTITION BY product_id ORDER BY changed_at))::INTEGER AS version,
       price, changed_at AS valid_from, valid_to
FROM periods
WHERE NOT is_deleted
