SELECT store_id,
       CASE WHEN delay > 1 THEN 'late' WHEN delay >= 0 THEN 'on_time'
            WHEN delay < 0 THEN 'future' ELSE 'undated' END AS timing,
       count(*) AS n_rows, max(delay)::INTEGER AS max_delay_days
FROM (SELECT store_id, received_at::DATE - day AS delay FROM {{uploads}})
GROUP BY ALL
