WITH cells AS (
    SELECT column_name, 0 AS part, plain::decimal(34, 7) AS x
    FROM {{export_plain_numbers}} UNPIVOT (plain FOR column_name IN (COLUMNS(* EXCLUDE row_id)))
    WHERE plain <> '' AND column_name NOT IN ('churn', 'fonctionnalites_total')
)
SELECT * EXCLUDE part FROM {{box_plots}}
