WITH seen AS (
    SELECT column_name, code, count(*) AS n
    FROM {{gold_accounts}}
    UNPIVOT (code FOR column_name IN (jour_souscription, secteur, pays, taille_entreprise, plan,
                                      couleur_theme_interface, code_datacenter, groupe_experimentation,
                                      polarite_csm, niveau_anciennete))
    GROUP BY ALL
)
SELECT column_name, code AS value, known IS NOT NULL AS declared, coalesce(n, 0) AS account_count,
       coalesce(n, 0) / sum(n) OVER (PARTITION BY column_name) AS share
FROM seen FULL JOIN (SELECT *, true AS known FROM {{encoded_codes}}) USING (column_name, code)
