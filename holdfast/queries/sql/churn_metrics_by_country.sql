WITH tested AS (
    SELECT model, coalesce(pays, 'unknown') AS pays, actual, predicted FROM {{churn_predictions}} WHERE jeu = 'TEST'
),
countries AS (
    SELECT model, pays, count(*) AS n, sum(actual) AS p, sum(mean_rank * actual) AS ranks,
           count(*) FILTER (predicted >= 0.5 AND actual = 1) AS tp,
           count(*) FILTER (predicted >= 0.5 AND actual = 0) AS fp
    FROM (SELECT *, (rank() OVER up + count(*) OVER up) / 2 AS mean_rank
          FROM tested
          WINDOW up AS (PARTITION BY model, pays ORDER BY predicted))
    GROUP BY ALL
)
SELECT model, pays, n, p / n AS churn_rate,
       if(tp = 0, 0, tp / p) AS recall, if(tp = 0, 0, tp / (tp + fp)) AS "precision",
       if(fp = 0, 0, fp / (n - p)) AS false_positive_rate,
       (ranks - p * (p + 1) / 2) / nullif(p * (n - p), 0) AS roc_auc,
       coalesce(sum(tp) OVER (PARTITION BY model) / nullif(sum(p) OVER (PARTITION BY model), 0), 0) AS overall_recall
FROM countries
