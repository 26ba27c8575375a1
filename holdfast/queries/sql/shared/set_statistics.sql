-- The medians and modes of each set.
SELECT jeu,
       median(COLUMNS('^(delai_reponse_support_h|heures_usage_30j|taux_adoption_pct)$')::decimal(18, 4))::decimal(7, 2),
       round_even(median(COLUMNS('^(csat|retards_paiement_12m|nb_integrations)$')), 0)::integer,
       (SELECT secteur FROM accounts WHERE jeu = own.jeu AND secteur IS NOT NULL
        GROUP BY secteur ORDER BY count(*) DESC, secteur LIMIT 1) AS secteur,
       (SELECT pays FROM accounts WHERE jeu = own.jeu AND pays IS NOT NULL
        GROUP BY pays ORDER BY count(*) DESC, pays LIMIT 1) AS pays
FROM accounts AS own
GROUP BY jeu
