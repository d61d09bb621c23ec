-- The feed with its sale day, timed in UTC.
WITH raw_sales AS (SELECT * FROM sales_feed)
SELECT * REPLACE (make_timestamp(epoch_us(received_at)) AS received_at) FROM {{dated_sales}}
