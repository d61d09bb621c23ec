SELECT store_id, date_trunc('month', sale_date)::DATE AS month, count(*) AS transactions,
       sum(paid) / 100 AS charged, sum(cents) / 100 AS revenue,
       sum(paid - cents) / 100 AS difference,
       count(*) FILTER (paid < cents) AS undercharged,
       count(*) FILTER (paid > cents) AS overcharged
FROM (SELECT *, round_even(amount * 100, 0)::BIGINT AS paid FROM {{lines}})
WHERE cents IS NOT NULL
GROUP BY ALL
