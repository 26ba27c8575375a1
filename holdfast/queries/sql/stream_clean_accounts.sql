SELECT * EXCLUDE (source_file, source_line, removed, failed_rule, kept, score)
FROM {{dedup_first_record}}
JOIN {{business_rule_check}} USING (row_id)
JOIN {{standardize_categories}} USING (row_id)
JOIN {{type_export_columns}} USING (row_id)
JOIN {{comment_polarity}} USING (row_id)
WHERE kept
