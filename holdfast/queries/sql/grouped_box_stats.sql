WITH cells AS (
    SELECT column_name, csat::double AS part, plain::decimal(34, 7) AS x
    FROM {{export_plain_numbers}} UNPIVOT (plain FOR column_name IN (tickets_support_90j, delai_reponse_support_h))
    WHERE plain <> '' AND csat <> ''
)
SELECT * EXCLUDE part, part AS csat
FROM {{box_plots}}
JOIN (SELECT column_name, nullif(corr(part, x), 'nan') AS r FROM cells GROUP BY ALL) USING (column_name)
