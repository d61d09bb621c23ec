SELECT * FROM {{store_days}}
ORDER BY daily_revenue DESC NULLS LAST, store_name NULLS LAST, city NULLS LAST, sale_date NULLS LAST
