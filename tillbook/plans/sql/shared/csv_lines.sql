-- Each non-empty line of each delivered file, split into fields. The header is record 0.
WITH files AS (
    SELECT file_id, source,
           [line FOR line IN string_split_regex(regexp_replace(content, '^\x{FEFF}', ''), '\r?\n')
            IF line <> ''] AS lines
    FROM csv_files
),
lines AS (
    SELECT file_id, source, generate_subscripts(lines, 1) - 1 AS record_no,
           unnest(lines) AS record_text
    FROM files
),
written AS (
    SELECT *, regexp_extract_all(',' || record_text, ',(?:"(?:[^"]|"")*"?)?[^,]*') AS parts
    FROM lines
)
SELECT file_id, source, record_no, record_text,
       regexp_full_match(parts[-1], ',"(?:[^"]|"")*') AS unclosed,
       [if(starts_with(part, ',"'),
           replace(regexp_extract(part, '(?s)^,"((?:[^"]|"")*)"?(.*)', 1), '""', '"')
               || regexp_extract(part, '(?s)^,"((?:[^"]|"")*)"?(.*)', 2),
           part[2:])
        FOR part IN parts] AS fields
FROM written
