SELECT model, jeu, threshold_pct,
       count(*) FILTER (alert AND actual = 1) AS tp, count(*) FILTER (alert AND actual = 0) AS fp,
       count(*) FILTER (NOT alert AND actual = 1) AS fn, count(*) FILTER (NOT alert AND actual = 0) AS tn,
       if(tp = 0, 0, tp / (tp + fp)) AS "precision", if(tp = 0, 0, tp / (tp + fn)) AS recall,
       if(tp = 0, 0, 2 * tp / (2 * tp + fn + fp)) AS f1, if(tp = 0, 0, 5 * tp / (5 * tp + 4 * fn + fp)) AS f2,
       if(5 * tp >= 3 * (tp + fp), recall, 0) AS constrained_recall
FROM (SELECT *, predicted >= threshold_pct / 100 AS alert
      FROM (SELECT *, unnest(range(10, 95, 5))::integer AS threshold_pct FROM {{churn_predictions}}))
GROUP BY model, jeu, threshold_pct
