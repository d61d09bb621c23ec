WITH RECURSIVE names AS (
    SELECT DISTINCT product_id,
           nullif(trim(regexp_replace(
               translate(product_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[ \t\r\n]+', ' ', 'g'), ' '), '') AS name
    FROM (FROM products UNION ALL BY NAME FROM product_updates)
    WHERE product_id IS NOT NULL
),
spokes AS (
    SELECT product_id, min(product_id) OVER (PARTITION BY name) AS hub
    FROM names
    WHERE name IS NOT NULL
),
links(here, there) AS (FROM spokes UNION SELECT hub, product_id FROM spokes),
-- A group's smallest id has no smaller neighbour, so only such ids need to be followed outwards.
reached(origin, product_id) AS (
    SELECT product_id, product_id FROM names ANTI JOIN links ON product_id = here AND there < here
    UNION
    SELECT origin, there FROM reached JOIN links ON product_id = here AND there > origin
)
SELECT product_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached
GROUP BY product_id
