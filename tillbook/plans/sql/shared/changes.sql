-- Each catalogue change once, timed in UTC.
SELECT DISTINCT * REPLACE (if(isnan(price), NULL, price) AS price,
                           make_timestamp(epoch_us(changed_at)) AS changed_at)
FROM product_updates
