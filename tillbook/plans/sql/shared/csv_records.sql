-- Each record with its file's header, its cells and the names of its non-numeric columns.
WITH lines AS {{csv_lines}},
records AS (
    SELECT r.*, h.fields AS header, NOT h.unclosed AS header_readable,
           r.unclosed OR len(r.fields) > len(h.fields) AS malformed,
           [if(list_contains(['', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'None'], field),
               NULL, field)
            FOR field IN r.fields] AS cells
    FROM lines r JOIN lines h ON r.file_id = h.file_id AND h.record_no = 0
    WHERE r.record_no > 0
)
SELECT *,
       [header[i] FOR i IN range(1, len(header) + 1)
        IF NOT regexp_full_match(cells[i], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
           OR isinf(try_cast(cells[i] AS DOUBLE))] AS not_numbers
FROM records
