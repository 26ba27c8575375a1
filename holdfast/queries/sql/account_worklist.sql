SELECT client_id, anciennete_mois, sieges_souscrits, revenu_mensuel_recurrent_eur, probability, alert,
       lifetime_value_eur, row_number() OVER (ORDER BY probability DESC NULLS LAST, client_id) AS position,
       (position - 1) // 20 + 1 AS page
FROM accounts LEFT JOIN {{stream_latest_scores}} USING (client_id)
