WITH changed AS {{changed_catalog}},
both_states AS (
    SELECT false AS is_new, * FROM {{lines}}
    UNION ALL
    SELECT true, * FROM (WITH products AS (FROM changed) FROM {{lines}})
)
SELECT product_id, product_name, category,
       count(*) FILTER (NOT is_new) AS old_lines, count(*) FILTER (is_new) AS new_lines,
       coalesce(sum(cents) FILTER (NOT is_new), 0) / 100 AS old_revenue,
       coalesce(sum(cents) FILTER (is_new), 0) / 100 AS new_revenue
FROM both_states
GROUP BY ALL
