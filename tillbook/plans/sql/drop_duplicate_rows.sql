SELECT *, count(*) AS copies FROM {{sales}} GROUP BY ALL
