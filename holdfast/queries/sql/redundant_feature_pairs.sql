SELECT *
FROM (SELECT unnest(['churn', 'valeur_vie_client_eur']) AS target, * FROM {{gold_correlations}})
WHERE column_a < column_b AND abs(r) >= 0.8 AND target NOT IN (column_a, column_b)
