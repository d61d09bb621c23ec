WITH distinct_rows AS (SELECT DISTINCT * FROM {{repaired}}),
broken AS {{broken_rules}}
SELECT if(EXISTS (FROM broken), 'SUCCESS WITH WARNINGS', 'SUCCESS') AS status,
       (SELECT count(*) FROM raw_sales) AS rows_in,
       (SELECT count(*) FROM raw_sales) - (SELECT count(*) FROM distinct_rows)
           AS duplicates_removed,
       (SELECT count(*) FROM distinct_rows WHERE amount IS NULL) AS nulls_dropped,
       count(*) AS rows_out,
       sum(cents) / 100 AS total_revenue,
       (SELECT count(*) FROM broken) AS warnings
FROM {{lines}}
