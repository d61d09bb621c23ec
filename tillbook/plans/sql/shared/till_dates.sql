-- The raw sales with the format of their date and the day read in it. A text is in a format if
-- writing the parsed value in that format gives the text back.
WITH parsed AS (
    SELECT *,
           try_strptime(sale_date, ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S', '%d/%m/%Y', '%Y%m%d'])
               AS moment
    FROM raw_sales
)
SELECT * EXCLUDE (moment),
       CASE WHEN sale_date IS NULL THEN 'missing'
            WHEN NOT isfinite(moment) OR year(moment) < 1 THEN 'unreadable'
            WHEN sale_date = strftime(moment, '%Y-%m-%d') THEN 'yyyy-MM-dd'
            WHEN sale_date = strftime(moment, '%Y-%m-%d %H:%M:%S') THEN 'yyyy-MM-dd HH:mm:ss'
            WHEN sale_date = strftime(moment, '%d/%m/%Y') THEN 'dd/MM/yyyy'
            WHEN sale_date = strftime(moment, '%Y%m%d') THEN 'yyyyMMdd'
            ELSE 'unreadable' END AS date_format,
       if(date_format = 'unreadable', NULL, moment::DATE) AS sale_day
FROM parsed
