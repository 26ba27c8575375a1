SELECT model, jeu, count(*) FILTER (actual = 1) AS positives, count(*) FILTER (actual = 0) AS negatives,
       (sum(mean_rank * actual) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS roc_auc,
       if(negatives > 0, avg(precision_there) FILTER (actual = 1), NULL) AS average_precision
FROM (SELECT *, (rank() OVER up + count(*) OVER up) / 2 AS mean_rank,
             avg(actual) OVER (PARTITION BY model, jeu ORDER BY predicted DESC) AS precision_there
      FROM {{churn_predictions}}
      WINDOW up AS (PARTITION BY model, jeu ORDER BY predicted))
GROUP BY model, jeu
