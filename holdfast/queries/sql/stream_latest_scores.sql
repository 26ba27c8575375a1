SELECT client_id, score_id, scored_at, if(isfinite(probability), probability, NULL) AS probability, alert,
       if(isfinite(lifetime_value_eur), lifetime_value_eur, NULL) AS lifetime_value_eur
FROM served_scores
WHERE client_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY scored_at DESC, score_id DESC) = 1
