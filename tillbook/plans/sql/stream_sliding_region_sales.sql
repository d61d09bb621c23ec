WITH placed AS (
    SELECT time_bucket(INTERVAL 6 HOURS, received_at) - to_hours(unnest([0, 6, 12, 18]))
               AS window_start,
           (SELECT min(region) FROM stores s WHERE s.store_id IS NOT DISTINCT FROM u.store_id)
               AS region,
           if(quantity > 0, trunc(quantity), 0)::BIGINT AS whole_units
    FROM {{uploads}} u
)
SELECT window_start, region, count(*) AS n_rows, sum(whole_units)::BIGINT AS units
FROM placed
GROUP BY ALL
