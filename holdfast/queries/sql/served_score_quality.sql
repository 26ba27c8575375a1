SELECT plan, count(*) AS account_count, count(score_id) AS scored, count(*) FILTER (churn = 1) AS churners,
       count(*) FILTER (churn = 1 AND alert) / nullif(churners, 0) AS detected_share,
       count(*) FILTER (churn = 0 AND alert) / nullif(count(*) FILTER (churn = 0), 0) AS false_alert_share,
       avg(abs(lifetime_value_eur - valeur_vie_client_eur)) AS value_gap_eur,
       100 * value_gap_eur / nullif(avg(valeur_vie_client_eur) FILTER (lifetime_value_eur IS NOT NULL), 0)
           AS value_gap_pct
FROM accounts LEFT JOIN {{stream_latest_scores}} USING (client_id)
GROUP BY plan
