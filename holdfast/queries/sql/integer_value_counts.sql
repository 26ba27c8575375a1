SELECT column_name, try_cast(trunc(try_cast(x AS decimal(38, 18))) AS bigint) AS value, count(*) AS row_count
FROM {{export_plain_numbers}}
UNPIVOT (x FOR column_name IN (anciennete_mois, csat, retards_paiement_12m, nb_integrations, tickets_support_90j,
                               sieges_souscrits, utilisateurs_actifs, connexions_30j, derniere_connexion_jours,
                               sante_compte_fin_periode))
WHERE value IS NOT NULL
GROUP BY ALL
