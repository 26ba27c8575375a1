SELECT accounts.*,
       try_cast(round_even(derniere_connexion_jours / nullif(anciennete_mois::double * 30, 0) * 100, 0) / 100
                AS decimal(10, 2)) AS inactivite_relative,
       if(derniere_connexion_jours >= 30, 1, 0) AS inactif_30j,
       try_cast(round_even(fonctionnalites_utilisees / nullif(fonctionnalites_incluses, 0) * 100, 0) / 100
                AS decimal(5, 2)) AS taux_fonctionnalites,
       CASE WHEN anciennete_mois > 12 THEN 'ANCIEN' WHEN anciennete_mois > 3 THEN 'ETABLI'
            WHEN anciennete_mois > 0 THEN 'RECENT' END AS niveau_anciennete,
       if(jour_souscription = 'L', 1, 0) AS jour_souscription_l,
       if(jour_souscription = 'M', 1, 0) AS jour_souscription_m,
       if(jour_souscription = 'ME', 1, 0) AS jour_souscription_me,
       if(jour_souscription = 'J', 1, 0) AS jour_souscription_j,
       if(jour_souscription = 'V', 1, 0) AS jour_souscription_v,
       if(jour_souscription = 'S', 1, 0) AS jour_souscription_s,
       if(jour_souscription = 'D', 1, 0) AS jour_souscription_d,
       if(secteur = 'TE', 1, 0) AS secteur_te,
       if(secteur = 'FI', 1, 0) AS secteur_fi,
       if(secteur = 'CO', 1, 0) AS secteur_co,
       if(secteur = 'SA', 1, 0) AS secteur_sa,
       if(secteur = 'IN', 1, 0) AS secteur_in,
       if(secteur = 'PB', 1, 0) AS secteur_pb,
       if(secteur = 'EN', 1, 0) AS secteur_en,
       if(pays = 'FR', 1, 0) AS pays_fr,
       if(pays = 'ES', 1, 0) AS pays_es,
       if(pays = 'CA', 1, 0) AS pays_ca,
       if(pays = 'DE', 1, 0) AS pays_de,
       if(pays = 'CH', 1, 0) AS pays_ch,
       if(pays = 'BE', 1, 0) AS pays_be,
       if(taille_entreprise = 'TPE', 1, 0) AS taille_entreprise_tpe,
       if(taille_entreprise = 'PME', 1, 0) AS taille_entreprise_pme,
       if(taille_entreprise = 'ETI', 1, 0) AS taille_entreprise_eti,
       if(taille_entreprise = 'GE', 1, 0) AS taille_entreprise_ge,
       if(plan = 'STR', 1, 0) AS plan_str,
       if(plan = 'PRO', 1, 0) AS plan_pro,
       if(plan = 'BUS', 1, 0) AS plan_bus,
       if(plan = 'ENT', 1, 0) AS plan_ent,
       if(couleur_theme_interface = 'C', 1, 0) AS couleur_theme_interface_c,
       if(couleur_theme_interface = 'VE', 1, 0) AS couleur_theme_interface_ve,
       if(couleur_theme_interface = 'B', 1, 0) AS couleur_theme_interface_b,
       if(couleur_theme_interface = 'V', 1, 0) AS couleur_theme_interface_v,
       if(couleur_theme_interface = 'S', 1, 0) AS couleur_theme_interface_s,
       if(code_datacenter = 'eu-w1', 1, 0) AS code_datacenter_eu_w1,
       if(code_datacenter = 'eu-w3', 1, 0) AS code_datacenter_eu_w3,
       if(code_datacenter = 'us-e1', 1, 0) AS code_datacenter_us_e1,
       if(code_datacenter = 'ap-s1', 1, 0) AS code_datacenter_ap_s1,
       if(groupe_experimentation = 'A', 1, 0) AS groupe_experimentation_a,
       if(groupe_experimentation = 'B', 1, 0) AS groupe_experimentation_b,
       if(groupe_experimentation = 'C', 1, 0) AS groupe_experimentation_c,
       if(polarite_csm = 'ALERTE', 1, 0) AS polarite_csm_alerte,
       if(polarite_csm = 'NEUTRE', 1, 0) AS polarite_csm_neutre,
       if(polarite_csm = 'POSITIF', 1, 0) AS polarite_csm_positif,
       if(polarite_csm = 'ABSENT', 1, 0) AS polarite_csm_absent,
       if(niveau_anciennete = 'RECENT', 1, 0) AS niveau_anciennete_recent,
       if(niveau_anciennete = 'ETABLI', 1, 0) AS niveau_anciennete_etabli,
       if(niveau_anciennete = 'ANCIEN', 1, 0) AS niveau_anciennete_ancien
FROM accounts LEFT JOIN {{silver_catalog}} USING (plan)
