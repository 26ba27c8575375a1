-- Trials with their score, and the sign that makes a higher score better.
SELECT * REPLACE (CASE WHEN isfinite(score) THEN score END AS score)
FROM (SELECT *,
             [m.value FOR m IN metrics
              IF m.name = if(objectif IN ('r2', 'mae', 'rmse', 'mape'), objectif, 'score')][-1] AS score,
             if(objectif IN ('mae', 'rmse', 'mape'), -1, 1) AS sign
      FROM tracking_runs
      WHERE etape = 'tuning')
