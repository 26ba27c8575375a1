WITH scores AS (SELECT * FROM {{threshold_sweep}} UNPIVOT (score FOR objective IN (f1, f2, constrained_recall)))
SELECT model, objective, threshold_pct, chosen.score AS val_score, tested.score AS test_score,
       tested."precision" AS test_precision, tested.recall AS test_recall
FROM (SELECT * FROM scores WHERE jeu = 'VAL'
      QUALIFY row_number() OVER (PARTITION BY model, objective ORDER BY round(score, 12) DESC, threshold_pct) = 1
     ) AS chosen
LEFT JOIN (SELECT * FROM scores WHERE jeu = 'TEST') AS tested USING (model, objective, threshold_pct)
