SELECT row_id, client_id, source_file, source_line, count(*) OVER (PARTITION BY client_id) - 1 AS removed
FROM account_exports
QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY source_file, source_line, row_id) = 1
