SELECT DISTINCT model, jeu, dense_rank() OVER down AS step, predicted AS score,
       (sum(actual) OVER down)::bigint AS tp, (sum(1 - actual) OVER down)::bigint AS fp,
       tp / (tp + fp) AS "precision",
       if(tp = 0, 0, tp / sum(actual) OVER (PARTITION BY model, jeu)) AS recall,
       if(fp = 0, 0, fp / sum(1 - actual) OVER (PARTITION BY model, jeu)) AS false_positive_rate
FROM {{churn_predictions}}
WINDOW down AS (PARTITION BY model, jeu ORDER BY predicted DESC)
