WITH present AS (
    SELECT column_name, code IS NOT NULL AS readable, false AS fractional FROM {{export_categories}}
    UNION ALL
    SELECT 'date_souscription', signup IS NOT NULL, false
    FROM {{export_text}} JOIN {{export_readings}} USING (row_id)
    WHERE date_souscription IS NOT NULL
    UNION ALL
    SELECT column_name, plain <> '',
           try_cast(plain AS double) % 1 <> 0 AND NOT regexp_matches(column_name, '_(pct|h|eur)$|^heures')
    FROM {{export_plain_numbers}} UNPIVOT (plain FOR column_name IN (COLUMNS(* EXCLUDE row_id)))
    WHERE column_name <> 'fonctionnalites_total'
)
SELECT column_name, count(*) AS present, count(*) FILTER (readable) AS converted,
       100 * converted / count(*) AS coverage_pct, converted = count(*) AS complete,
       count(*) FILTER (fractional) AS rounded
FROM present
GROUP BY column_name
