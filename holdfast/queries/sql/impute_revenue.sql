SELECT client_id,
       coalesce(given, listed) AS revenu_mensuel_recurrent_eur,
       CASE WHEN given IS NOT NULL THEN 'given' WHEN listed IS NOT NULL THEN 'catalog' ELSE 'uncomputable' END AS origin
FROM (SELECT client_id, revenu_mensuel_recurrent_eur AS given,
             try_cast(sieges_souscrits * prix_mensuel_par_siege_eur AS decimal(12, 2)) AS listed
      FROM accounts LEFT JOIN {{silver_catalog}} USING (plan))
