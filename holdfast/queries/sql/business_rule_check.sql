SELECT row_id,
       CASE
           WHEN regexp_full_match(t.client_id, 'CLI-[0-9]+') IS NOT TRUE THEN 'client_id'
           WHEN (t.anciennete_mois IS NULL OR n.anciennete_mois BETWEEN 1 AND 36) IS NOT TRUE THEN 'anciennete_mois'
           WHEN (t.utilisateurs_actifs IS NULL OR n.utilisateurs_actifs >= 0
                 AND (t.sieges_souscrits IS NULL OR n.utilisateurs_actifs <= n.sieges_souscrits)) IS NOT TRUE
               THEN 'utilisateurs_actifs'
           WHEN (t.taux_adoption_pct IS NULL OR n.taux_adoption_pct BETWEEN 0 AND 100) IS NOT TRUE
               THEN 'taux_adoption_pct'
           WHEN (t.csat IS NULL OR n.csat BETWEEN 1 AND 5) IS NOT TRUE THEN 'csat'
           WHEN (t.sante_compte_fin_periode IS NULL OR n.sante_compte_fin_periode BETWEEN 0 AND 100) IS NOT TRUE
               THEN 'sante_compte_fin_periode'
           WHEN (t.churn IS NULL OR n.churn IN (0, 1)) IS NOT TRUE THEN 'churn'
       END AS failed_rule,
       failed_rule IS NULL AS kept
FROM {{export_text}} AS t
JOIN {{export_readings}} AS n USING (row_id)
