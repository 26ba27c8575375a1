WITH fates AS (
    SELECT if(firsts.row_id IS NULL, 'deduplication', failed_rule) AS fate
    FROM {{business_rule_check}} AS checked
    LEFT JOIN {{dedup_first_record}} AS firsts ON firsts.row_id = checked.row_id
),
steps AS (
    SELECT step::integer AS step, step_name, count(fate) AS removed
    FROM (SELECT unnest(range(8)) AS step,
                 unnest(['deduplication', 'client_id', 'anciennete_mois', 'utilisateurs_actifs', 'taux_adoption_pct',
                         'csat', 'sante_compte_fin_periode', 'churn']) AS step_name)
    LEFT JOIN fates ON fate = step_name
    GROUP BY ALL
)
SELECT *, rows_kept + removed AS rows_in, if(rows_in = 0, 100, 100 * rows_kept / rows_in) AS kept_pct
FROM (SELECT *, ((SELECT count(*) FROM fates) - sum(removed) OVER (ORDER BY step))::bigint AS rows_kept FROM steps)
