SELECT date_trunc('hour', received_at) AS hour_start, count(*) AS n_rows,
       count(*) FILTER (quantity < 0) AS negative_quantity,
       count(*) FILTER (amount > 500000) AS amount_outlier,
       count(*) FILTER (quantity > 10000) AS large_quantity,
       count(*) FILTER (day > received_at::DATE) AS future_date,
       count(*) FILTER (amount IS NULL) AS null_amount
FROM {{uploads}}
GROUP BY ALL
