SELECT date_format, sale_day, count(*) AS n_rows FROM {{till_dates}} GROUP BY ALL
