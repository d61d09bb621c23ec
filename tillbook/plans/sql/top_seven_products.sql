SELECT (row_number() OVER (ORDER BY sum(quantity) DESC, product_name NULLS LAST))::INTEGER
           AS position,
       product_name, sum(quantity)::BIGINT AS qty,
       nullif(regexp_extract(product_name, '[^\t-\r\x1c-\x1f\x{85}\pZ]+'), '') AS short_label
FROM {{lines}}
GROUP BY product_name
QUALIFY position <= 7
