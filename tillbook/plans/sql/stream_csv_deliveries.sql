WITH loadable AS (SELECT file_id, count(*) AS n FROM {{csv_sales}} GROUP BY file_id),
versions AS (
    SELECT file_name, content, count(*) AS sent, max(n) AS n, min(logged_at) AS logged_at
    FROM csv_files LEFT JOIN loadable USING (file_id)
    WHERE source = 'sales'
    GROUP BY file_name, content
)
SELECT file_name, sum(sent)::BIGINT AS deliveries, count(content) AS versions,
       coalesce(sum(n), 0)::BIGINT AS records,
       make_timestamp(epoch_us(min(logged_at))) AS first_logged
FROM versions
GROUP BY file_name
