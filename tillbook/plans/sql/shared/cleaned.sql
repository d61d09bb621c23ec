-- The distinct repaired sales that have an amount, in whole units.
SELECT * REPLACE (try_cast(coalesce(trunc(quantity), 0) AS BIGINT) AS quantity)
FROM (SELECT DISTINCT * FROM {{repaired}})
WHERE amount IS NOT NULL
