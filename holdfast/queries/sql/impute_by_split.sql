SELECT client_id, jeu,
       coalesce(a.delai_reponse_support_h, s.delai_reponse_support_h)::decimal(6, 2) AS delai_reponse_support_h,
       coalesce(a.csat, s.csat) AS csat,
       coalesce(a.heures_usage_30j, s.heures_usage_30j) AS heures_usage_30j,
       coalesce(a.taux_adoption_pct, s.taux_adoption_pct)::decimal(5, 2) AS taux_adoption_pct,
       coalesce(a.retards_paiement_12m, s.retards_paiement_12m) AS retards_paiement_12m,
       coalesce(a.nb_integrations, s.nb_integrations) AS nb_integrations,
       coalesce(a.secteur, s.secteur) AS secteur,
       coalesce(a.pays, s.pays) AS pays,
       list_sum([a.delai_reponse_support_h IS NULL AND s.delai_reponse_support_h IS NOT NULL,
                 a.csat IS NULL AND s.csat IS NOT NULL,
                 a.heures_usage_30j IS NULL AND s.heures_usage_30j IS NOT NULL,
                 a.taux_adoption_pct IS NULL AND s.taux_adoption_pct IS NOT NULL,
                 a.retards_paiement_12m IS NULL AND s.retards_paiement_12m IS NOT NULL,
                 a.nb_integrations IS NULL AND s.nb_integrations IS NOT NULL,
                 a.secteur IS NULL AND s.secteur IS NOT NULL,
                 a.pays IS NULL AND s.pays IS NOT NULL]::integer[])::integer AS filled
FROM accounts AS a JOIN {{set_statistics}} AS s USING (jeu)
