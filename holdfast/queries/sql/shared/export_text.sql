-- Exported rows with every value trimmed, and null where blank.
SELECT row_id,
       nullif(regexp_replace(COLUMNS(* EXCLUDE (row_id, source_file, source_line, ingested_at)),
                             '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g'), '')
FROM account_exports
