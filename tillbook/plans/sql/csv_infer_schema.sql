WITH headings AS (
    SELECT file_id, generate_subscripts(fields, 1)::INTEGER AS position,
           unnest(fields) AS column_name
    FROM {{csv_lines}}
    WHERE record_no = 0 AND NOT unclosed
),
cells AS (
    SELECT h.*, r.record_no, r.cells[h.position] AS cell
    FROM headings h LEFT JOIN {{csv_records}} r ON h.file_id = r.file_id AND NOT r.malformed
)
SELECT file_id, position, column_name,
       CASE WHEN count(record_no) = 0 THEN 'string'
            WHEN count(*) = count(try_cast(cell AS BIGINT))
                            FILTER (regexp_full_match(cell, '[+-]?\d+')) THEN 'bigint'
            WHEN count(cell) = count(cell)
                 FILTER (regexp_full_match(cell, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                         AND isfinite(try_cast(cell AS DOUBLE)))
                 THEN 'double'
            ELSE 'string' END AS inferred_type
FROM cells
GROUP BY ALL
