WITH both_inputs AS (
    SELECT date_trunc('week', received_at)::DATE AS week,
           sale_id, store_id, product_id, quantity, sale_date, amount
    FROM {{uploads}}
    UNION
    SELECT NULL, * FROM {{sales}}
),
classes AS (
    SELECT store_id, week, column_name, count(*) AS n,
           [coalesce(sign(value), -2), round(log2(if(value > 0, value, 1)))::INTEGER] AS size_class
    FROM both_inputs UNPIVOT INCLUDE NULLS (value FOR column_name IN (quantity, amount))
    GROUP BY ALL
),
compared AS (
    SELECT w.*, size_class, if(c.week IS NULL, 0, n) AS now, if(c.week IS NULL, n, 0) AS usual
    FROM (SELECT DISTINCT store_id, week, column_name FROM classes WHERE week IS NOT NULL) w
    JOIN classes c ON c.store_id IS NOT DISTINCT FROM w.store_id AND c.column_name = w.column_name
    WHERE coalesce(c.week, w.week) = w.week
),
gaps AS (
    SELECT *, abs(sum(now) OVER so_far / sum(now) OVER whole
                  - sum(usual) OVER so_far / nullif(sum(usual) OVER whole, 0)) AS gap
    FROM compared
    WINDOW whole AS (PARTITION BY store_id, week, column_name),
           so_far AS (PARTITION BY store_id, week, column_name ORDER BY size_class)
)
SELECT store_id, week, column_name, sum(now)::BIGINT AS n_rows,
       sum(usual)::BIGINT AS baseline_rows, max(gap) AS distance,
       distance - least(distance, sqrt(ln(2e4) / 2 * (1 / n_rows + 1 / nullif(baseline_rows, 0))))
           AS excess,
       excess > 0.1 AS is_drifting
FROM gaps
GROUP BY store_id, week, column_name
