SELECT file_id, record_no,
       CASE WHEN unclosed THEN 'unclosed_quote'
            WHEN malformed THEN 'too_many_fields'
            ELSE 'bad_number' END AS reason,
       record_text
FROM {{csv_records}}
WHERE malformed OR list_has_any(not_numbers, ['quantity', 'amount', 'price'])
