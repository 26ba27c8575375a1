SELECT *, if(account_count = 0, 100, 100 * computed / account_count) AS coverage_pct
FROM (SELECT count(*) AS account_count,
             count(COLUMNS('^(inactivite_relative|inactif_30j|taux_fonctionnalites|niveau_anciennete)$'))
      FROM {{gold_accounts}})
UNPIVOT (computed FOR column_name IN (COLUMNS(* EXCLUDE account_count)))
