-- The defined correlations between different numeric gold columns.
WITH cells AS (
    UNPIVOT (SELECT client_id,
                    COLUMNS(* EXCLUDE (client_id, date_souscription, jour_souscription, secteur, pays,
                                       taille_entreprise, plan, couleur_theme_interface, code_datacenter,
                                       groupe_experimentation, polarite_csm, jeu, niveau_anciennete))::double
             FROM {{gold_accounts}})
    ON COLUMNS(* EXCLUDE client_id) INTO NAME name VALUE x
)
SELECT a.name AS column_a, b.name AS column_b, corr(a.x, b.x) AS r
FROM cells AS a JOIN cells AS b USING (client_id)
WHERE a.name <> b.name
GROUP BY ALL
HAVING isfinite(r)
