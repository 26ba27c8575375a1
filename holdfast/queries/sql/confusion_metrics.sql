SELECT model, jeu, tp, fp, fn, tn, (tp + tn) / (tp + fp + fn + tn) AS accuracy, recall,
       if(fp = 0, 0, fp / (fp + tn)) AS false_positive_rate, "precision"
FROM {{threshold_sweep}}
WHERE threshold_pct = 50
