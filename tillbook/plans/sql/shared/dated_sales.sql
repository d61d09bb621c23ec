-- The raw sales with the day that an exact yyyy-MM-dd stands for.
SELECT *,
       CASE WHEN regexp_full_match(sale_date, '\d{4}-\d\d-\d\d') AND sale_date >= '0001'
            THEN try_cast(sale_date AS DATE) END AS day
FROM {{sales}}
