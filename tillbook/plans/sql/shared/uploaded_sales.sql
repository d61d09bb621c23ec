-- The sale columns of the feed.
SELECT sale_id, store_id, product_id, quantity, sale_date, amount FROM sales_feed
