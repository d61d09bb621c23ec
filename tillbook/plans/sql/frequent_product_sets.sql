WITH RECURSIVE items AS (
    SELECT *, count(DISTINCT sale_id) OVER () AS all_baskets
    FROM {{basket_items}}
    QUALIFY count(*) OVER (PARTITION BY product_id) >= greatest(5, all_baskets / 2000)
),
grown(sale_id, all_baskets, ids) AS (
    SELECT sale_id, all_baskets, [product_id] FROM items
    UNION ALL
    SELECT i.sale_id, i.all_baskets, list_append(g.ids, i.product_id)
    FROM grown g JOIN items i ON i.sale_id = g.sale_id AND i.product_id > g.ids[-1]
    QUALIFY count(*) OVER (PARTITION BY g.ids, i.product_id) >= greatest(5, i.all_baskets / 2000)
)
SELECT array_to_string(ids, ',') AS product_ids, len(ids)::INTEGER AS set_size,
       count(*) AS baskets, count(*) / all_baskets AS support
FROM grown
WHERE len(ids) > 1
GROUP BY ids, all_baskets
