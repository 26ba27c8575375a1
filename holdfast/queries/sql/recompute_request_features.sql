WITH sent AS (
    SELECT DISTINCT request_id,
           [CASE json_type(v)
                WHEN 'BOOLEAN' THEN v::boolean::double
                WHEN 'VARCHAR' THEN try_cast(regexp_extract(v ->> '$', '^[+-]?(\d+\.?\d*|\.\d+)$') AS double)
                ELSE try_cast(v ->> '$' AS double)
            END
            FOR v IN json_extract(if(json_valid(body), body, '{}'), [
                '$.data.anciennete_mois', '$.data.sieges_souscrits', '$.data.utilisateurs_actifs',
                '$.data.fonctionnalites_utilisees', '$.data.derniere_connexion_jours',
                '$.data.plan_str', '$.data.plan_pro', '$.data.plan_bus', '$.data.plan_ent'])] AS x
    FROM score_requests
),
bounded AS (
    SELECT request_id, ['STR', 'PRO', 'BUS', 'ENT'][list_position(x[6:], list_max(x[6:]))] AS plan,
           least(greatest(x[1], 1), 36) AS tenure, x[2] AS seats, least(x[3], x[2]) AS active,
           x[4] AS used, x[5] AS idle
    FROM sent
    WHERE list_count(x) = 9
)
SELECT request_id, plan, tenure AS anciennete_mois, active AS utilisateurs_actifs,
       round_even(active / nullif(seats, 0) * 100 * 100, 0) / 100 AS taux_adoption_pct,
       round_even(seats * prix_mensuel_par_siege_eur::double * 100, 0) / 100 AS revenu_mensuel_recurrent_eur,
       round_even(idle / (tenure * 30) * 100, 0) / 100 AS inactivite_relative,
       round_even(used / nullif(fonctionnalites_incluses, 0) * 100, 0) / 100 AS taux_fonctionnalites,
       if(idle >= 30, 1, 0) AS inactif_30j,
       CASE WHEN tenure <= 3 THEN 'RECENT' WHEN tenure <= 12 THEN 'ETABLI' ELSE 'ANCIEN' END AS niveau_anciennete
FROM bounded LEFT JOIN {{silver_catalog}} USING (plan)
