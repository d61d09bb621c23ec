WITH marked AS (
    SELECT store_id, received_at,
           received_at > lag(received_at) OVER (PARTITION BY store_id ORDER BY received_at)
                         + INTERVAL 30 MINUTES AS opens
    FROM {{uploads}}
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY store_id ORDER BY received_at) AS session
    FROM marked
)
SELECT store_id, min(received_at) AS session_start, max(received_at) AS session_end,
       count(*) AS n_rows
FROM numbered
GROUP BY store_id, session
