SELECT column_a AS target,
       row_number() OVER (PARTITION BY column_a ORDER BY round(abs(r), 9) DESC, column_b)::integer AS rank,
       column_b AS column_name, r, if(r > 0, 'augmente', 'diminue') AS direction
FROM {{gold_correlations}}
WHERE column_a IN ('churn', 'valeur_vie_client_eur')
QUALIFY rank <= 10
