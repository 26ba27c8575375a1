SELECT *
FROM (SELECT COLUMNS(*)::varchar FROM {{set_statistics}})
UNPIVOT INCLUDE NULLS (fill_value FOR column_name IN (COLUMNS(* EXCLUDE jeu)))
